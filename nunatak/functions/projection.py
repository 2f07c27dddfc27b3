"""Map projections as closed-form Column math (Snyder, Map Projections, 1987).

The constants of a projection are computed once on the driver; each row then costs a
handful of JVM math calls inside whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col

# GRS80 ellipsoid: semi-major axis in metres and inverse flattening.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
WGS84_INV_F = 298.257223563


@dataclass(frozen=True)
class LambertConformalConic:
    """Ellipsoidal Lambert conformal conic with one or two standard parallels."""

    lat_origin: float
    lon_central: float
    parallel_1: float
    parallel_2: float
    false_easting: float = 500000.0
    false_northing: float = 500000.0
    a: float = GRS80_A
    inv_f: float = GRS80_INV_F

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - e * e * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        s = math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        """(n, a*F, rho0)."""
        p1, p2 = math.radians(self.parallel_1), math.radians(self.parallel_2)
        p0 = math.radians(self.lat_origin)
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        if abs(p1 - p2) < 1e-12:
            n = math.sin(p1)
        else:
            n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        big_f = m1 / (n * t1**n)
        af = self.a * big_f
        rho0 = af * t0**n
        return n, af, rho0

    # -- Python versions, for tests and driver-side checks -----------------------------
    def forward_py(self, lon: float, lat: float) -> tuple[float, float]:
        n, af, rho0 = self.constants
        rho = af * self._t(math.radians(lat)) ** n
        theta = n * math.radians(_wrap180(lon - self.lon_central))
        return self.false_easting + rho * math.sin(theta), self.false_northing + rho0 - rho * math.cos(theta)

    # -- Column versions ---------------------------------------------------------------
    def forward(self, lon, lat) -> tuple[Column, Column]:
        """(x, y) in metres of geographic (lon, lat) in degrees."""
        n, af, rho0 = self.constants
        e = self.e
        phi = F.radians(as_col(lat))
        s = F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - s * e) / (F.lit(1.0) + s * e), F.lit(e / 2))
        rho = F.lit(af) * F.pow(t, F.lit(n))
        dlon = as_col(lon) - F.lit(self.lon_central)
        dlon = F.when(dlon > 180, dlon - 360).when(dlon <= -180, dlon + 360).otherwise(dlon)
        theta = F.radians(dlon) * F.lit(n)
        x = F.lit(self.false_easting) + rho * F.sin(theta)
        y = F.lit(self.false_northing + rho0) - rho * F.cos(theta)
        return x, y

    def inverse(self, x, y) -> tuple[Column, Column]:
        """(lon, lat) in degrees of projected (x, y) in metres; lon in (-180, 180]."""
        n, af, rho0 = self.constants
        e = self.e
        dx = as_col(x) - F.lit(self.false_easting)
        dy = F.lit(rho0) - (as_col(y) - F.lit(self.false_northing))
        sign = 1.0 if n > 0 else -1.0
        rho = F.sqrt(dx * dx + dy * dy) * F.lit(sign)
        t = F.pow(rho / F.lit(af), F.lit(1.0 / n))
        theta = F.atan2(dx * F.lit(sign), dy * F.lit(sign))
        lon = F.lit(self.lon_central) + F.degrees(theta / F.lit(n))
        chi = F.lit(math.pi / 2) - F.atan(t) * 2
        e2, e4, e6, e8 = e**2, e**4, e**6, e**8
        c2 = e2 / 2 + 5 * e4 / 24 + e6 / 12 + 13 * e8 / 360
        c4 = 7 * e4 / 48 + 29 * e6 / 240 + 811 * e8 / 11520
        c6 = 7 * e6 / 120 + 81 * e8 / 1120
        c8 = 4279 * e8 / 161280
        phi = chi + F.sin(chi * 2) * c2 + F.sin(chi * 4) * c4 + F.sin(chi * 6) * c6 + F.sin(chi * 8) * c8
        return normalize_lon(lon), F.degrees(phi)


@dataclass(frozen=True)
class PolarStereographic(LambertConformalConic):
    """North polar stereographic: the conic whose cone is flat, with its origin at the pole and true scale at ``parallel_1``."""

    @property
    def constants(self) -> tuple[float, float, float]:
        p = math.radians(self.parallel_1)
        return 1.0, self.a * self._m(p) / self._t(p), 0.0


def _wrap180(d: float) -> float:
    while d > 180:
        d -= 360
    while d <= -180:
        d += 360
    return d


def normalize_lon(lon) -> Column:
    """Longitude folded into (-180, 180]."""
    c = as_col(lon)
    r = c - F.ceil((c - F.lit(180.0)) / F.lit(360.0)) * F.lit(360.0)
    return r


# The projection of all grids of the ice-cap region: origin 65 N, central meridian
# 19 W, standard parallels 64.25 and 65.75, false easting and northing 500000 m, GRS80.
ICECAP_LCC = LambertConformalConic(65.0, -19.0, 64.25, 65.75)

# Polar grids of ice-sheet models: true scale at 70 N, 45 W towards -y, WGS84.
NORTH_POLAR = PolarStereographic(90.0, -45.0, 70.0, 70.0, 0.0, 0.0, inv_f=WGS84_INV_F)


def rotated_to_geographic(rlon, rlat, pole_lon: float, pole_lat: float) -> tuple[Column, Column]:
    """Geographic (lon, lat) in degrees of rotated-pole coordinates (degrees).

    ``pole_lon``/``pole_lat`` give the position of the rotated north pole.
    """
    pl, pp = math.radians(pole_lon), math.radians(pole_lat)
    rl = F.radians(as_col(rlon))
    rp = F.radians(as_col(rlat))
    lat = F.asin(F.lit(math.cos(pp)) * F.cos(rp) * F.cos(rl) + F.lit(math.sin(pp)) * F.sin(rp))
    a = F.lit(-math.sin(pp)) * F.cos(rl) * F.cos(rp) + F.lit(math.cos(pp)) * F.sin(rp)
    b = F.sin(rl) * F.cos(rp)
    lon = F.atan2(F.lit(math.sin(pl)) * a - F.lit(math.cos(pl)) * b, F.lit(math.cos(pl)) * a + F.lit(math.sin(pl)) * b)
    return normalize_lon(F.degrees(lon)), F.degrees(lat)


def geographic_to_rotated(lon, lat, pole_lon: float, pole_lat: float) -> tuple[Column, Column]:
    """Rotated-pole (rlon, rlat) in degrees of geographic coordinates (degrees)."""
    pl, pp = math.radians(pole_lon), math.radians(pole_lat)
    lam = F.radians(as_col(lon)) - F.lit(pl)
    phi = F.radians(as_col(lat))
    rlat = F.asin(F.cos(phi) * F.lit(math.cos(pp)) * F.cos(lam) + F.sin(phi) * F.lit(math.sin(pp)))
    rlon = F.atan2(-F.sin(lam) * F.cos(phi), F.sin(phi) * F.lit(math.cos(pp)) - F.cos(phi) * F.lit(math.sin(pp)) * F.cos(lam))
    return normalize_lon(F.degrees(rlon)), F.degrees(rlat)
