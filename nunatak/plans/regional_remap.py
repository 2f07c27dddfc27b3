"""The regional model's months remapped to the model grid by the area that cells have in common.

A cell of the rotated grid is a quadrilateral in the model grid's projection. Its overlaps with
the square model cells are computed once, stored, and used for every month. They keep the
integral of a field, which bilinear weights do not.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.projection import rotated_to_geographic
from nunatak.operators.coverage import covered_cells
from nunatak.operators.grid import grid_cells
from nunatak.operators.remap import maybe_broadcast, neighbour_values
from nunatak.plans.grids import region_grids
from nunatak.plans.regional import MONTH, NO_BALANCE, regional_records
from nunatak.session import scratch_path, spread_groups
from nunatak.sources.descriptors import GridSpec

SOURCE = ["src_iy", "src_ix"]
VARIABLES = {"smb": "climatic_mass_balance", "tas": "ice_surface_temp", "pr": "precipitation"}
#: Metres of a degree of latitude.
DEGREE = 111_200
#: Corners of a cell, counter-clockwise, from its centre.
CORNERS = [(-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5)]


def _placed(cells: DataFrame, s: GridSpec, t: GridSpec, j, i, x: str, y: str) -> DataFrame:
    """``cells`` with ``x`` and ``y``: where index (``j``, ``i``) of the rotated grid ``s`` lies on ``t``, in cells from its edge."""
    lon, lat = rotated_to_geographic(F.lit(s.x0) + i * s.dx, F.lit(s.y0) + j * s.dy, s.pole_lon, s.pole_lat)
    # inline() gives each step its own columns; else every use would repeat the whole expression behind it
    there = cells.select("*", F.inline(F.array(F.struct(lon.alias("_lon"), lat.alias("_lat")))))
    px, py = t.projection().forward(F.col("_lon"), F.col("_lat"))
    return there.select(*cells.columns, F.inline(F.array(F.struct(((px - t.x_edge) / t.dx).alias(x), ((py - t.y_edge) / t.dy).alias(y)))))


def rotated_cell_edges(spark: SparkSession, s: GridSpec, t: GridSpec) -> DataFrame:
    """The edges of every cell of ``s`` near the grid ``t``, counter-clockwise: ``src_iy``, ``src_ix`` and ends in cells of ``t``."""
    cells = grid_cells(spark, s.nx, s.ny).select(F.col("iy").alias("src_iy"), F.col("ix").alias("src_ix"))
    margin = math.ceil(3 * max(s.dx, s.dy) * DEGREE / min(t.dx, t.dy))  # cells beside those that overlap are needed for gradients
    near = _placed(cells, s, t, F.col("src_iy"), F.col("src_ix"), "x", "y")
    near = near.where(F.col("x").between(-margin, t.nx + margin) & F.col("y").between(-margin, t.ny + margin)).select(*SOURCE)
    sides = F.array(*[F.struct(*[F.lit(float(v)).alias(k) for k, v in zip(("pi", "pj", "qi", "qj"), (*a, *b))]) for a, b in zip(CORNERS, CORNERS[1:] + CORNERS[:1])])
    edges = near.select(*SOURCE, F.inline(sides))
    for end in "pq":
        edges = _placed(edges, s, t, F.col("src_iy") + F.col(f"{end}j"), F.col("src_ix") + F.col(f"{end}i"), f"{end}x", f"{end}y")
    return edges.select(*SOURCE, "px", "py", "qx", "qy")


def cell_centroids(edges: DataFrame) -> DataFrame:
    """``xs`` and ``ys``, the centroid of each source cell."""
    cross = F.col("px") * F.col("qy") - F.col("qx") * F.col("py")
    part = lambda p, q: F.sum((F.col(p) + F.col(q)) * cross) / (3 * F.sum(cross))
    return edges.groupBy(*SOURCE).agg(part("px", "qx").alias("xs"), part("py", "qy").alias("ys"))


def stored_geometry(spark: SparkSession, root: str, source: str = "rot_005", target: str = "fine_1000") -> tuple[GridSpec, DataFrame, DataFrame]:
    """The target grid, and stored for reuse: overlaps (``dst_iy``, ``dst_ix``, ``w`` as a share of the target, ``cx``, ``cy``) and centroids."""
    grids = region_grids(spark, root)
    t = grids[target]
    edges = rotated_cell_edges(spark, grids[source], t)
    overlaps = covered_cells(edges.withColumn("sign", F.lit(-1.0)), SOURCE, t.nx, t.ny)
    tables = []
    for name, table in (("overlaps", overlaps.withColumnsRenamed({"iy": "dst_iy", "ix": "dst_ix", "area": "w"})), ("centroids", cell_centroids(edges))):
        path = scratch_path(spark, name)
        table.write.parquet(path)
        tables.append(spark.read.parquet(path))
    return t, *tables


def _means(linked: DataFrame, value) -> DataFrame:
    """Per month and target the mean of each variable over the overlaps that have it, and the share of the target that is covered."""
    means = []
    for v, name in VARIABLES.items():
        mean = F.sum(F.col("w") * value(v)) / F.sum(F.when(F.col(v).isNotNull(), F.col("w")))
        means.append((F.coalesce(mean, F.lit(NO_BALANCE)) if v == "smb" else mean).alias(name))
    found = linked.groupBy(*MONTH, "dst_iy", "dst_ix").agg(*means, F.sum("w").alias("covered_fraction"))
    return found.withColumnsRenamed({"dst_iy": "iy", "dst_ix": "ix"})


def regional_remap_conservative(spark: SparkSession, root: str) -> DataFrame:
    """Monthly regional forcing on the 1 km grid by overlap area, with the share of each cell that delivered cells cover.

    Balance is -200000 where no overlapping cell has one. Over covered cells the integral of a field stays what it was.
    """
    t, overlaps, _ = stored_geometry(spark, root)
    records = spread_groups(regional_records(spark, root), MONTH).withColumnsRenamed({"iy": "src_iy", "ix": "src_ix"})
    # a target meets a few source cells, so that overlaps are bounded by the model grid
    return _means(records.join(maybe_broadcast(overlaps, t.nx * t.ny * 4), SOURCE), F.col)


def regional_remap_conservative2(spark: SparkSession, root: str) -> DataFrame:
    """As regional_remap_conservative, with every source cell's gradient taken into account.

    The gradient fits the four cells beside it, and is 0 where one of them has no value. Fields linear in x and y come out as they are.
    """
    t, overlaps, centroids = stored_geometry(spark, root)
    places = centroids.withColumnsRenamed({"src_iy": "iy", "src_ix": "ix"})
    records = spread_groups(regional_records(spark, root), MONTH).drop("mask").join(F.broadcast(places), ["iy", "ix"])
    around = neighbour_values(records, [*VARIABLES, "xs", "ys"], MONTH)
    across = lambda v, a, b: F.col(f"{v}_{a}") - F.col(f"{v}_{b}")
    xe, ye, xn, yn = across("xs", "e", "w"), across("ys", "e", "w"), across("xs", "n", "s"), across("ys", "n", "s")
    area = xe * yn - ye * xn
    slopes = []
    for v in VARIABLES:
        ve, vn = across(v, "e", "w"), across(v, "n", "s")
        slopes += [F.col(f"{v}_self").alias(v), ((ve * yn - ye * vn) / area).alias(f"{v}_x"), ((xe * vn - xn * ve) / area).alias(f"{v}_y")]
    sources = around.select(*MONTH, F.col("iy").alias("src_iy"), F.col("ix").alias("src_ix"), F.col("xs_self").alias("xs"), F.col("ys_self").alias("ys"), *slopes)
    there = lambda v: F.col(v) + F.coalesce(F.col(f"{v}_x") * (F.col("cx") - F.col("xs")) + F.col(f"{v}_y") * (F.col("cy") - F.col("ys")), F.lit(0.0))
    return _means(sources.join(maybe_broadcast(overlaps, t.nx * t.ny * 4), SOURCE), there).drop("covered_fraction")
