"""Connected groups of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nunatak.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's group: ``node``, ``component``.

    ``links`` has two columns of one ordered type, in any direction and with repeats; links
    with a null end or to themselves don't count. Nodes that are the smallest of their group
    have no row, so that no links give no rows.

    Each round hangs the larger neighbours of every node on its smallest neighbour, then
    every node with its smaller neighbours on the smallest of them, until only stars are
    left. Links never become more than in the round before, minima are taken before rows
    are shuffled, and rounds grow with the logarithm of a group's diameter.
    """
    a, b = links.columns
    now = reliable_checkpoint(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    )
    state = None
    while True:
        sides = now.select(F.explode(F.array(F.struct(F.col("hi").alias("u"), F.col("lo").alias("v")), F.struct(F.col("lo").alias("u"), F.col("hi").alias("v"))))).select("col.*")
        least = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = now.select(F.col("lo").alias("u"), F.col("hi").alias("v")).join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        root = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(root, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        now = reliable_checkpoint(smaller.union(root.select("hi", F.col("m").alias("lo"))).distinct())
        found = tuple(now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first())
        if found == state:
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        state = found
