"""Grid descriptors and the coordinates of every cell of the region's grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.projection import LambertConformalConic, geographic_to_rotated, rotated_to_geographic
from nunatak.model import RESOLUTIONS
from nunatak.operators.grid import centre_x, centre_y, grid_cells, grid_size_at
from nunatak.sources.descriptors import GridSpec, load_grids, parse_grid_descriptors
from nunatak.sources.tables import read_table


def grid_descriptor_parse(spark: SparkSession, root: str) -> DataFrame:
    """One row per grid descriptor with type, size, first centre, spacing and projection."""
    return parse_grid_descriptors(read_table(spark, root, "grid_lines"))


def region_grids(spark: SparkSession, root: str) -> dict[str, GridSpec]:
    return load_grids(read_table(spark, root, "grid_lines"))


def cell_centres_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Every cell centre of every projected grid in metres and geographic degrees."""
    parts = []
    for gid, g in sorted(region_grids(spark, root).items()):
        if g.gridtype != "projection":
            continue
        cells = grid_cells(spark, g.nx, g.ny)
        x, y = centre_x(g), centre_y(g)
        lon, lat = g.projection().inverse(x, y)
        parts.append(cells.select(F.lit(gid).alias("grid_id"), "iy", "ix", x.alias("x"), y.alias("y"), lon.alias("lon"), lat.alias("lat")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rotated_pole_coords(spark: SparkSession, root: str, grid_id: str = "rot_005") -> DataFrame:
    """Geographic lon/lat of each cell of the rotated-pole grid."""
    g = region_grids(spark, root)[grid_id]
    cells = grid_cells(spark, g.nx, g.ny)
    rl = F.lit(g.x0) + F.col("ix") * F.lit(g.dx)
    rp = F.lit(g.y0) + F.col("iy") * F.lit(g.dy)
    lon, lat = rotated_to_geographic(rl, rp, g.pole_lon, g.pole_lat)
    return cells.select("iy", "ix", rl.alias("rlon"), rp.alias("rlat"), lon.alias("lon"), lat.alias("lat"))


def cell_corner_bounds(spark: SparkSession, root: str, grid_id: str = "fine_1000") -> DataFrame:
    """Four geographic corners (counter-clockwise from lower-left) of every cell."""
    g = region_grids(spark, root)[grid_id]
    proj = g.projection()
    cells = grid_cells(spark, g.nx, g.ny)
    corners = []
    for sx, sy in [(-1, -1), (1, -1), (1, 1), (-1, 1)]:
        x = centre_x(g) + F.lit(sx * g.dx / 2)
        y = centre_y(g) + F.lit(sy * g.dy / 2)
        lon, lat = proj.inverse(x, y)
        corners.append(F.struct(lon.alias("lon"), lat.alias("lat")))
    return cells.select("iy", "ix", F.array(*corners).alias("corners"))


def grid_size_at_resolution(spark: SparkSession, root: str, base: str = "src_500", base_res: int = 500) -> DataFrame:
    """Domain grid sizes at each run resolution, derived from the 500 m grid."""
    g = region_grids(spark, root)[base]
    rows = []
    for res in RESOLUTIONS:
        nx, ny = grid_size_at(g.nx, g.ny, base_res, res)
        rows.append((res, nx, ny, g.x_edge + res / 2, g.y_edge + res / 2))
    return spark.createDataFrame(rows, "res int, nx int, ny int, x0 double, y0 double")


def rotated_index(s: GridSpec, projection: LambertConformalConic, cells: DataFrame) -> DataFrame:
    """``cells`` with ``fx``, ``fy`` in place of ``x``, ``y``: where these points lie on the rotated-pole grid ``s``, in grid indices."""
    kept = [c for c in cells.columns if c not in ("x", "y")]
    lon, lat = projection.inverse("x", "y")
    # inline() gives each step its own columns; else every use would repeat the whole expression behind it
    at = cells.select(*kept, F.inline(F.array(F.struct(lon.alias("lon"), lat.alias("lat")))))
    rlon, rlat = geographic_to_rotated(F.col("lon"), F.col("lat"), s.pole_lon, s.pole_lat)
    return at.select(*kept, F.inline(F.array(F.struct(((rlon - s.x0) / s.dx).alias("fx"), ((rlat - s.y0) / s.dy).alias("fy")))))


def rotated_source_index(s: GridSpec, t: GridSpec, cells: DataFrame) -> DataFrame:
    """(iy, ix, fx, fy): where the centres of ``cells`` on grid ``t`` lie on the rotated-pole grid ``s``, in grid indices."""
    return rotated_index(s, t.projection(), cells.select("iy", "ix", centre_x(t).alias("x"), centre_y(t).alias("y")))


def rotated_remap_weights(spark: SparkSession, root: str, source: str = "rot_005", target: str = "fine_1000") -> DataFrame:
    """Bilinear weights from the regional model's rotated-pole grid to the model grid, to be written once and reused.

    Targets of which a corner with a weight lies outside the source grid have no rows.
    """
    grids = region_grids(spark, root)
    s, t = grids[source], grids[target]
    at = rotated_source_index(s, t, grid_cells(spark, t.nx, t.ny))
    at = at.select("iy", "ix", F.floor("fx").cast("int").alias("i"), F.floor("fy").cast("int").alias("j"), "fx", "fy")
    a, b = F.col("fx") - F.col("i"), F.col("fy") - F.col("j")
    corners = F.array(*[
        F.struct((F.col("j") + dj).alias("src_iy"), (F.col("i") + di).alias("src_ix"), ((a if di else 1 - a) * (b if dj else 1 - b)).alias("w"))
        for dj in (0, 1) for di in (0, 1)
    ])
    used = at.select(F.col("iy").alias("dst_iy"), F.col("ix").alias("dst_ix"), F.filter(corners, lambda c: c["w"] != 0).alias("c"))
    inside = F.forall("c", lambda c: c["src_iy"].between(0, s.ny - 1) & c["src_ix"].between(0, s.nx - 1))
    return used.where(inside).select("dst_iy", "dst_ix", F.inline("c"))
