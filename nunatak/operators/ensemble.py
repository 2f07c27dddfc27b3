"""Parameter ensembles: Latin hypercube draws, inverse CDFs, bootstrap, defaults, sweeps.

Random draws use ``rand(seed)`` on generated rows, so a run with a given seed and
partitioning is reproducible.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.operators.rowindex import dense_index


# Expected rows per ranking group of the Latin hypercube (groups are filled uniformly).
LHS_ROWS_PER_GROUP = 200_000


def latin_hypercube(spark: SparkSession, params: Sequence[str], n: int, seed: int = 0) -> DataFrame:
    """Long table (id, param, u): for each parameter one point in each 1/n stratum.

    Each (id, parameter) row gets a uniform random key ``_r``; the strata of a parameter
    are the ranks of its keys. Ranks are computed without holding a parameter in one
    task: the key range [0, 1) is cut into ``g`` equal slices (``g`` grows with ``n`` so
    that a slice holds about ``LHS_ROWS_PER_GROUP`` rows), rows are numbered inside their
    (parameter, slice) group, and a small table of slice counts gives each slice's
    offset. Slice and rank are functions of the drawn values only, and ``rand`` is
    seeded per partition of the generated rows, so a recomputed task draws and ranks
    the same values.
    """
    groups = max(1, n // LHS_ROWS_PER_GROUP)
    ids = spark.range(n).select(F.col("id").cast("int").alias("id"))
    plist = F.array(*[F.lit(p) for p in params])
    df = ids.select("id", F.explode(plist).alias("param"))
    df = df.withColumn("_r", F.rand(seed)).withColumn("_u", F.rand(seed + 7919))
    df = df.withColumn("_s", F.least(F.floor(F.col("_r") * F.lit(groups)).cast("int"), F.lit(groups - 1)))
    local = F.row_number().over(Window.partitionBy("param", "_s").orderBy("_r", "id")) - 1
    if groups == 1:
        # one slice per parameter (n is at most LHS_ROWS_PER_GROUP): its offset is 0
        ranked = df.withColumn("_off", F.lit(0)).withColumn("_k", local)
    else:
        counts = df.groupBy("param", "_s").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("param").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("param", "_s", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        ranked = df.withColumn("_k", local).join(offsets, ["param", "_s"])
    k = F.col("_off") + F.col("_k")
    return ranked.select("id", "param", ((k + F.col("_u")) / F.lit(n)).alias("u"))


def inverse_cdf_uniform(draws: DataFrame, dists: DataFrame) -> DataFrame:
    """Uniform(loc, scale) quantile loc + u * scale (upper bound loc + scale)."""
    j = draws.join(F.broadcast(dists.select("param", "loc", "scale")), "param")
    return j.select("id", "param", (F.col("loc") + F.col("u") * F.col("scale")).alias("value"))


def to_wide(long: DataFrame, params: Sequence[str], key: str = "id") -> DataFrame:
    """Long (key, param, value) to one column per parameter, in the given order."""
    aggs = [F.max(F.when(F.col("param") == p, F.col("value"))).alias(p) for p in params]
    return long.groupBy(key).agg(*aggs)


def add_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add a constant column for each default whose name is not already a column."""
    new = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    return df.withColumns(new) if new else df


def bootstrap_rows(spark: SparkSession, table: DataFrame, n: int, order: str, seed: int = 0) -> DataFrame:
    """n rows drawn uniformly with replacement from ``table``; ``id`` = draw number.

    The table gets a dense 0-based index on its unique ``order`` key (no one-task
    window), each draw picks floor(u * m), and an equi-join fetches the rows.
    """
    m = table.count()
    if m == 0:
        raise ValueError("cannot bootstrap from an empty table")
    draws = spark.range(n).select(F.col("id").cast("int").alias("id"), F.floor(F.rand(seed) * F.lit(m)).cast("long").alias("_pick"))
    indexed = dense_index(table, order, "_pick")
    return draws.join(indexed, "_pick").drop("_pick")


def parameter_sweep(spark: SparkSession, values: Mapping[str, Sequence]) -> DataFrame:
    """Every combination of the value lists in list order, the last list varying fastest.

    A combination follows from its number, so only the lists themselves are held by the driver.
    """
    sizes = [len(v) for v in values.values()]
    columns = []
    for k, (name, choices) in enumerate(values.items()):
        place = F.floor(F.col("id") / math.prod(sizes[k + 1 :])) % len(choices)
        columns.append(F.get(F.array(*[F.lit(float(x)) for x in choices]), place.cast("int")).alias(name))
    return spark.range(math.prod(sizes)).select(F.col("id").cast("int").alias("id"), *columns)


def duplicate_names(a: Sequence[str], b: Sequence[str]) -> list[str]:
    """Names present in both lists (reported when two tables are put side by side)."""
    bs = set(b)
    return [x for x in a if x in bs]


def inverse_cdf(draws: DataFrame, dists: DataFrame) -> DataFrame:
    """Quantiles of the draws; only uniform(loc, scale) distributions are defined."""
    return inverse_cdf_uniform(draws, dists)


def hstack(a: DataFrame, b: DataFrame, key: str = "id") -> DataFrame:
    """Columns of ``b`` beside those of ``a`` by row id; ``b`` wins on shared names."""
    shared = [c for c in a.columns if c in b.columns and c != key]
    return a.drop(*shared).join(b, key)
