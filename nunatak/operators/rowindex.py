"""Dense 0-based row numbers without a single-task window.

A window without ``partitionBy`` sorts the whole table in one task. Instead the table
is range-partitioned on the order key and sorted inside each partition; every row's
(partition, position) is taken with ``monotonically_increasing_id`` and stored in a
reliable checkpoint, and a small table of per-partition counts (one row per
partition) gives the offsets.

The numbering is stored before it is used twice on purpose: a partition id read in
two branches of one plan (rows and counts) can differ between the branches, because
adaptive execution may coalesce the shuffle partitions of each branch differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nunatak.session import reliable_checkpoint

_POSITION_BITS = 33


def dense_index(df: DataFrame, order: str, name: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 0-based position of each row in ascending ``order`` (unique key).

    Without ``partitions`` the range partitioning takes the session's shuffle
    partitions and adaptive execution may coalesce them (a small table then gets few
    partitions and files); coalesced partitions are contiguous key ranges, and the
    numbering is taken in the same stage, so the order holds either way.
    """
    ranged = df.repartitionByRange(partitions, F.col(order)) if partitions else df.repartitionByRange(F.col(order))
    ranged = ranged.sortWithinPartitions(order)
    tagged = reliable_checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.select(
        *df.columns,
        F.shiftrightunsigned("_mid", _POSITION_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_local"),
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_off")
    # one row per partition: the offsets table is bounded by the partition count
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_pid", "_local", "_off")


row_index = dense_index
