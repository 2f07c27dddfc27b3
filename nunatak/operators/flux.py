"""Sector statistics with 1-sigma uncertainties.

Values of sectors are summed; independent sigmas combine as the root of the sum of
squares (RSS). Running totals add sigmas linearly, as the workbook does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nunatak.session import reliable_checkpoint


def unpivot_years(wide: DataFrame, years: Sequence[int], keys: Sequence[str], value_prefix: str = "y", sigma_prefix: str = "s") -> DataFrame:
    """Wide (value, sigma) column pairs per year to rows (keys..., year, val, sigma)."""
    pairs = ", ".join(f"{y}, `{value_prefix}{y}`, `{sigma_prefix}{y}`" for y in years)
    stacked = F.expr(f"stack({len(years)}, {pairs}) as (year, val, sigma)")
    return wide.select(*keys, stacked).withColumn("year", F.col("year").cast("int"))


def rss(c) -> Column:
    """Root of the sum of squares of the non-null values; null when all are null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.sqrt(F.sum(x * x))


def major_sector(c) -> Column:
    """Integer part of a sector code (1.1 and 1.2 both go to 1)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.floor(x).cast("int")


def sum_by_group(df: DataFrame, keys: Sequence[str], sigma: str = "rss") -> DataFrame:
    """Sum of ``val`` and combined ``sigma`` per group; ``sigma='sum'`` adds them linearly."""
    s = rss("sigma") if sigma == "rss" else F.sum("sigma")
    return df.groupBy(*keys).agg(F.sum("val").alias("val"), s.alias("sigma"), F.count(F.lit(1)).alias("n_lines"))


def running_total(df: DataFrame, partition: Sequence[str] | None, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Cumulative sums in ``order``; a row whose own value is null stays null.

    Normally the partition is the sector group, whose size is bounded by the number of
    years. With ``partition=None`` the running sum crosses all groups; it is then
    computed without a single-task window: the rows are range-partitioned on ``order``,
    each partition keeps its own running sums, and the totals of the partitions before
    it (a table with one row per partition) are added.
    """
    if partition is None:
        return _global_running_total(df, order, cols)
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.when(F.col(c).isNotNull(), F.sum(c).over(w)))
    return out


def _global_running_total(df: DataFrame, order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    # no explicit partition count: adaptive execution may coalesce the ranges of a small table
    ranged = df.repartitionByRange(*[F.col(o) for o in order]).sortWithinPartitions(*order)
    # the partition id is stored before it is read by two branches (see rowindex)
    tagged = reliable_checkpoint(ranged.withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = tagged.groupBy("_pid").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0.0)).alias(f"_o_{c}") for c in cols])
    # one row per partition: bounded by the partition count
    out = tagged.join(F.broadcast(offsets), "_pid")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.when(F.col(c).isNotNull(), F.sum(c).over(local) + F.col(f"_o_{c}")))
    return out.drop("_pid", *[f"_o_{c}" for c in cols])


def sigma_band(val="val", sigma="sigma") -> tuple[Column, Column]:
    """Lower and upper one-sigma band."""
    return F.col(val) - F.col(sigma), F.col(val) + F.col(sigma)


def join_common(frames: Sequence[DataFrame], how: str = "left") -> DataFrame:
    """Fold of joins on all common columns, anchored on the first frame."""
    out = frames[0]
    for f in frames[1:]:
        common = [c for c in out.columns if c in f.columns]
        out = out.join(f, common, how)
    return out


def sum_by_sector(df: DataFrame, keys: Sequence[str] = ("year",), sigma: str = "rss") -> DataFrame:
    """Sum by the integer part of the sector code, RSS (or linear) sigmas."""
    return sum_by_group(df.withColumn("sector_group", major_sector("sector")), [*keys, "sector_group"], sigma=sigma)


def total_flux(df: DataFrame, keys: Sequence[str] = ("year",), sigma: str = "rss") -> DataFrame:
    """Total over all sectors per key; ``sigma='sum'`` adds sigmas linearly as written."""
    s = rss("sigma") if sigma == "rss" else F.sum("sigma")
    return df.groupBy(*keys).agg(F.sum("val").alias("total"), s.alias("sigma"))
