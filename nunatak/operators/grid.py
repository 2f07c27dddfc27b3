"""Grid geometry on cell tables: index grids, coordinates, block averages.

Cells are keyed by integer indices (iy, ix); coordinates are derived columns
``x = x0 + ix*dx``. Grid enumeration uses ``spark.range`` split into index rows, so
a grid of any size is generated in parallel without a cross join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.sources.descriptors import GridSpec

RESOLUTIONS = [500, 1000, 2000, 4000]


def grid_cells(spark: SparkSession, nx: int, ny: int, rows_per_partition: int = 1_000_000) -> DataFrame:
    """All (iy, ix) of an ny x nx grid (the 'meshgrid' of two index axes)."""
    total = nx * ny
    parts = max(1, -(-total // rows_per_partition))
    ids = spark.range(0, total, 1, parts)
    return ids.select((F.col("id") / nx).cast("int").alias("iy"), (F.col("id") % nx).cast("int").alias("ix"))


def centre_x(grid: GridSpec, ix="ix") -> Column:
    c = F.col(ix) if isinstance(ix, str) else ix
    return F.lit(grid.x0) + c * F.lit(grid.dx)


def centre_y(grid: GridSpec, iy="iy") -> Column:
    c = F.col(iy) if isinstance(iy, str) else iy
    return F.lit(grid.y0) + c * F.lit(grid.dy)


def assign_coords(df: DataFrame, grid: GridSpec) -> DataFrame:
    """Add x, y cell-centre coordinates from the integer keys."""
    return df.withColumn("x", centre_x(grid)).withColumn("y", centre_y(grid))


def set_grid(df: DataFrame, grid: GridSpec) -> DataFrame:
    """Attach a grid to index-only data: coordinates plus an on-grid flag."""
    inside = F.col("iy").between(0, grid.ny - 1) & F.col("ix").between(0, grid.nx - 1)
    return assign_coords(df, grid).withColumn("on_grid", inside)


def axis_count(first_edge: float, last_edge: float, step: float) -> int:
    """Number of cell centres between two outer edges: int((e1 - e0) / d) + 1 less one."""
    return int((last_edge - first_edge) / step)


def grid_size_at(nx: int, ny: int, base_res: float, res: float) -> tuple[int, int]:
    """Grid size of a domain at ``res`` derived from its size at ``base_res``."""
    f = res / base_res
    return int(nx / f), int(ny / f)


def block_keys(factor_col: Column, iy="iy", ix="ix") -> tuple[Column, Column]:
    fy = F.floor(F.col(iy) / factor_col).cast("int")
    fx = F.floor(F.col(ix) / factor_col).cast("int")
    return fy, fx


def multi_resolution(
    cells: DataFrame,
    base_res: int,
    resolutions: Sequence[int],
    keys: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Block statistics for several coarser resolutions in one job.

    Each cell is exploded once per resolution (a literal list of factors), then one
    aggregation groups by (keys, res, by, bx). Spark combines partial aggregates on the
    map side, so the shuffle carries at most one row per block and resolution per task.
    ``aggs`` maps output name -> aggregate expression over the cell columns.
    """
    factors = F.array(*[F.struct(F.lit(r).alias("res"), F.lit(r // base_res).alias("f")) for r in resolutions])
    df = cells.withColumn("_r", F.explode(factors))
    by, bx = block_keys(F.col("_r.f"))
    df = df.withColumn("res", F.col("_r.res")).withColumn("by", by).withColumn("bx", bx).drop("_r")
    out = df.groupBy(*keys, "res", "by", "bx").agg(*[a.alias(n) for n, a in aggs.items()])
    return out.select(*keys, "res", "by", "bx", *aggs.keys())


def block_average(
    cells: DataFrame,
    values: Sequence[str],
    x0: float,
    y0: float,
    block: float,
    x: str = "x",
    y: str = "y",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average valid values into blocks of size ``block`` anchored at (x0, y0).

    ``bx = floor((x - x0) / block)``; partial blocks at the far edge average what they
    hold; blocks with no valid value stay null. ``n_cells`` counts source cells.
    """
    bx = F.floor((F.col(x) - F.lit(x0)) / F.lit(block)).cast("int")
    by = F.floor((F.col(y) - F.lit(y0)) / F.lit(block)).cast("int")
    df = cells.withColumn("by", by).withColumn("bx", bx)
    return df.groupBy(*keys, "by", "bx").agg(*[F.avg(v).alias(v) for v in values], F.count(F.lit(1)).alias("n_cells"))


meshgrid = grid_cells
