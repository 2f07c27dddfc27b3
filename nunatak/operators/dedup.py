"""Keep one row per key: the latest delivery wins.

The winner is taken with ``max(struct(order..., payload...))`` in a hash aggregate, so the
choice is deterministic (ties go to the next order column, then to the payload) and
Spark combines partial maxima on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (then payload)."""
    fields = [*order, *payload]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def first_by_position(df: DataFrame, keys: Sequence[str], pos: str) -> DataFrame:
    """De-duplicate keeping the first occurrence (least ``pos``) of each key."""
    others = [c for c in df.columns if c not in keys and c != pos]
    best = F.min(F.struct(F.col(pos), *[F.col(c) for c in others])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [pos, *others]])
