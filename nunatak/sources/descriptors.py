"""Grid descriptors and option override lists: ``key = value`` text to tables.

Descriptor lines arrive one row per line (``grid_id, line_no, line``). The parse is a
regular-expression projection followed by one conditional aggregation per grid, so it
runs the same way over six grids or six million.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nunatak.functions.projection import LambertConformalConic

_SETTING = r"^\s*([^=#\s][^=]*?)\s*=\s*(.*?)\s*$"

# Descriptor keys and the column each one fills.
DESCRIPTOR_COLUMNS = [
    ("gridtype", "gridtype", "string"),
    ("xsize", "nx", "int"),
    ("ysize", "ny", "int"),
    ("xfirst", "x0", "double"),
    ("xinc", "dx", "double"),
    ("yfirst", "y0", "double"),
    ("yinc", "dy", "double"),
    ("latitude_of_projection_origin", "lat_origin", "double"),
    ("longitude_of_central_meridian", "lon_central", "double"),
    ("standard_parallel", "standard_parallels", "array<double>"),
    ("grid_north_pole_longitude", "pole_lon", "double"),
    ("grid_north_pole_latitude", "pole_lat", "double"),
]


def settings(lines: DataFrame, group: str = "grid_id", line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """One row per ``key = value`` line: (group, order, key, value).

    Blank lines and lines starting with '#' are skipped. Keys and values are trimmed;
    one trailing comma and surrounding double quotes are removed from values.
    """
    text = F.col(line_col)
    is_setting = ~F.trim(text).startswith("#") & (F.trim(text) != "") & text.rlike(_SETTING)
    value = F.trim(F.regexp_extract(text, _SETTING, 2))
    value = F.trim(F.regexp_replace(value, r",\s*$", ""))
    value = F.regexp_replace(value, r'^"(.*)"$', "$1")
    return lines.where(is_setting).select(
        F.col(group),
        F.col(order_col),
        F.regexp_extract(text, _SETTING, 1).alias("key"),
        value.alias("value"),
    )


def parse_grid_descriptors(lines: DataFrame) -> DataFrame:
    """One row per grid with its type, size, first centre, spacing and projection."""
    kv = settings(lines)
    aggs = []
    for key, name, typ in DESCRIPTOR_COLUMNS:
        # the last line wins when a key is repeated
        raw = F.max_by(F.when(F.col("key") == key, F.col("value")), F.when(F.col("key") == key, F.col("line_no")))
        if typ == "array<double>":
            parts = F.split(raw, ",")
            val = F.when(raw.isNull(), F.lit(None)).otherwise(
                F.transform(parts, lambda p: F.trim(p).try_cast("double"))
            )
        elif typ == "string":
            val = raw
        else:
            val = F.trim(raw).try_cast("double")
            if typ == "int":
                val = val.cast("int")
        aggs.append(val.alias(name))
    return kv.groupBy("grid_id").agg(*aggs)


def parse_option_overrides(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Override lines ``name:key = value;`` to (key, value) rows; quotes are removed."""
    pattern = r':(\S+)\s*=\s*"?([^";]*)"?\s*;'
    return lines.where(F.col(line_col).rlike(pattern)).select(
        F.regexp_extract(line_col, pattern, 1).alias("key"),
        F.regexp_extract(line_col, pattern, 2).alias("value"),
    )


@dataclass(frozen=True)
class GridSpec:
    """A regular grid: first cell centre (x0, y0), spacing and size."""

    grid_id: str
    gridtype: str | None
    nx: int
    ny: int
    x0: float
    dx: float
    y0: float
    dy: float
    lat_origin: float | None = None
    lon_central: float | None = None
    standard_parallels: tuple[float, ...] | None = None
    pole_lon: float | None = None
    pole_lat: float | None = None

    @property
    def x_edge(self) -> float:
        return self.x0 - self.dx / 2

    @property
    def y_edge(self) -> float:
        return self.y0 - self.dy / 2

    def projection(self) -> LambertConformalConic:
        p = self.standard_parallels or (self.lat_origin,)
        p1, p2 = (p[0], p[1]) if len(p) > 1 else (p[0], p[0])
        return LambertConformalConic(self.lat_origin, self.lon_central, p1, p2)


def load_grids(lines: DataFrame) -> dict[str, GridSpec]:
    """Parse the descriptors and bring the (small, fixed) grid table to the driver.

    Grid descriptors are a dimension table: one row per grid. The result feeds only
    constants of later expressions.
    """
    out = {}
    for r in parse_grid_descriptors(lines).collect():
        sp = tuple(r["standard_parallels"]) if r["standard_parallels"] is not None else None
        out[r["grid_id"]] = GridSpec(
            r["grid_id"], r["gridtype"], r["nx"], r["ny"], r["x0"], r["dx"], r["y0"], r["dy"],
            r["lat_origin"], r["lon_central"], sp, r["pole_lon"], r["pole_lat"],
        )
    return out


def read_option_overrides(spark, path: str) -> DataFrame:
    """Override list text files (``name:key = value;`` lines) to (key, value) rows."""
    return parse_option_overrides(spark.read.text(path))
