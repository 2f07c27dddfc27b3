"""Joins, unions and small set operations of cell tables and lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nunatak.operators.rowindex import dense_index


def join_on_key(a: DataFrame, b: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi join on a key."""
    return a.join(b, key)


def zip_rows(a: DataFrame, b: DataFrame, order_a: str, order_b: str) -> DataFrame:
    """Positional join: the k-th row of ``a`` beside the k-th row of ``b`` (by their orders)."""
    ia = dense_index(a, order_a, "_k")
    ib = dense_index(b, order_b, "_k")
    return ia.join(ib, "_k").drop("_k")


def merge_vars(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Cell-aligned merge of tables holding different variables (full outer join)."""
    return reduce(lambda x, y: x.join(y, list(keys), "full"), frames)


def add_fields(a: DataFrame, b: DataFrame, keys: Sequence[str], var: str) -> DataFrame:
    """Cell-aligned sum of one variable of two tables; missing if either is missing."""
    j = a.select(*keys, F.col(var).alias("_a")).join(b.select(*keys, F.col(var).alias("_b")), list(keys))
    return j.select(*keys, (F.col("_a") + F.col("_b")).alias(var))


def stack_by_position(fields: DataFrame, file_col: str, times: DataFrame, time_col: str = "time") -> DataFrame:
    """The t-th input (files sorted by name) becomes the t-th record of ``times``.

    ``fields`` has a file-name column; ``times`` lists record times. Both sides are
    ranked by a distributed dense index (no single-task window over all files) and
    joined on the rank.
    """
    files = dense_index(fields.select(file_col).distinct(), file_col, "_t")
    recs = dense_index(times.select(time_col).distinct(), time_col, "_t")
    pos = files.join(recs, "_t").drop("_t")
    return fields.join(pos, file_col).drop(file_col)


def merge_time(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of tables along time (order is applied when written)."""
    return reduce(lambda x, y: x.unionByName(y), frames)


def concat_rows(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), frames)


def duplicate_keys(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Values of ``col`` present in both tables."""
    u = a.select(col).distinct().unionAll(b.select(col).distinct())
    return u.groupBy(col).count().where(F.col("count") > 1).select(col)


def union_keys(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    return a.select(col).union(b.select(col)).distinct()


def sort_keys(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def distinct_map_keys(df: DataFrame, map_col: str) -> DataFrame:
    """Sorted distinct keys of a map column over all rows."""
    return df.select(F.explode(F.map_keys(map_col)).alias("key")).distinct().orderBy("key")


def record_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
