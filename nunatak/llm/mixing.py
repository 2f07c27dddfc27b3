"""A training order in which the share of each source changes over time.

Every source has a schedule, its weight in each phase of training. The integral of the
schedule is what the source may demand by any moment. Its documents, in a fixed random
order and read again as often as needed, meet that demand word by word; the inverse of the
cumulative demand at a document's first word is its position in training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.llm.text import WORD, packed, read
from nunatak.operators.rowindex import dense_index
from nunatak.session import reliable_checkpoint

#: Slices of the random order of each source. Offsets come from one row per source and slice.
SLICES = 4096


@dataclass(frozen=True)
class Schedule:
    """Weights of one kind of source: ``weights[k]`` holds for the k-th of equally long phases."""

    weights: tuple[float, ...]

    @property
    def total(self) -> float:
        return sum(self.weights) / len(self.weights)

    def position(self, share: Column) -> Column:
        """The moment, from 0 to 1, by which ``share`` of all that the source gets is used up."""
        out, start, n = F.lit(1.0), 0.0, len(self.weights)
        steps = []
        for k, w in enumerate(self.weights):
            part = w / n / self.total
            if part:
                steps.append((start, part, k))
            start += part
        for start, part, k in steps:
            here = (F.lit(float(k)) + F.least(F.lit(1.0), (share - start) / part)) / n
            out = here if start == 0.0 else F.when(share >= start, here).otherwise(out)
        return out


#: Light sources fade, heavy ones grow; over the whole training they weigh 1, 2 and 3.
CURRICULUM = (Schedule((1.5, 1.0, 0.5)), Schedule((2.0, 2.0, 2.0)), Schedule((2.0, 3.0, 4.0)))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule] = CURRICULUM, most: int = 3) -> DataFrame:
    """What each source gives to the mix: ``source``, ``source_size``, ``kind`` and ``target`` in words.

    ``sizes`` has ``source`` and ``size``. Sources in the order of their code points, null
    last, take the schedules in turn. All targets together are all words there are. None is
    above ``most`` times its source; what is above goes to the others by weight, until none is.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # a character before the text keeps the empty name apart from null, and null behind all names
    ranked = dense_index(by_source.withColumn("_name", F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))), "_name", "_rank")
    weights = F.array(*[F.lit(s.total) for s in schedules])
    sources = reliable_checkpoint(
        ranked.select("source", "source_size", (F.col("_rank") % len(schedules)).cast("int").alias("kind"))
        .withColumn("weight", F.get(weights, F.col("kind")))
    )
    full = F.col("source_size") * most
    rate, words = 0.0, None
    while True:
        # each round raises the rate, so a source that is full stays full: as many rounds as groups of sources that fill up together
        capped = full <= F.lit(rate) * F.col("weight")
        x = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(capped, full)).alias("full"), F.sum(F.when(~capped, F.col("weight"))).alias("open")
        ).first()
        words = x["all"] or 0
        new = (words - (x["full"] or 0)) / x["open"] if x["open"] else rate
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return sources.withColumn("target", F.least(full.cast("double"), F.lit(rate) * F.col("weight")))


def training_positions(docs: DataFrame, schedules: Sequence[Schedule] = CURRICULUM, most: int = 3, seed: int = 7) -> DataFrame:
    """Where each document stands in training.

    ``docs`` has a unique ``doc_id``, ``source`` and ``size`` in words. Returns these with
    ``source_size``, ``target``, ``taken``, the words that the mix takes of the document, and
    ``positions``, one for each reading of it, from 0 to 1. A document at the end of its
    source's target is taken up to the last word asked for. Documents without words are
    taken 0 times and have no position. The result depends on ids and sizes only.
    """
    docs = reliable_checkpoint(
        docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.xxhash64(F.lit(seed), "doc_id").alias("_order"))
        .withColumn("_slice", F.pmod(F.shiftright("_order", 20), F.lit(SLICES)))
    )
    targets = reliable_checkpoint(source_targets(docs, schedules, most))
    slices = docs.groupBy("source", "_slice").agg(F.sum("size").alias("_n"))
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("source", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")).alias("s")
    starts = starts.join(targets.alias("t"), F.expr("s.source <=> t.source")).select("s.*", "source_size", "kind", "target")
    inside = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_in", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("d")
    placed = placed.join(starts.alias("o"), F.expr("d.source <=> o.source and d._slice = o._slice")).select(
        "d.doc_id", "d.source", "d.size", "source_size", "target", "kind", (F.col("_in") + F.col("_start")).alias("_first")
    )
    asked = F.round("target").cast("long")
    reading = lambda k: F.greatest(F.lit(0), F.least(F.col("size"), asked - F.col("_first") - F.col("source_size") * k))
    share = lambda k: (F.col("_first") + F.col("source_size") * k) / F.col("target")

    def position(k: int) -> Column:
        at = F.lit(None).cast("double")
        for i, s in enumerate(schedules):
            at = F.when(F.col("kind") == i, s.position(share(k))).otherwise(at)
        return F.when(reading(k) > 0, at)

    return placed.select(
        "doc_id", "source", "size", "source_size", "target",
        sum((reading(k) for k in range(1, most)), reading(0)).alias("taken"),
        F.array_compact(F.array(*[position(k) for k in range(most)])).alias("positions"),
    )


def n_words(text: str = "text") -> Column:
    """Words of the column ``text``; 0 for null."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words taken of it, in the order of its first position."""
    docs = read(spark, root, "documents").select("doc_id", "source", n_words().alias("size"))
    mix = training_positions(docs).withColumn("position", F.get("positions", F.lit(0)))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "position", "positions").orderBy(F.col("position").asc_nulls_last(), "doc_id")


def in_training_order(docs: DataFrame, schedules: Sequence[Schedule] = CURRICULUM, most: int = 3) -> DataFrame:
    """``docs`` in training order, a row for each reading of a document.

    Adds ``mix_position`` to the caller's columns (replacing one of that name). Rows that
    share a ``doc_id``, or have none, count as one document and stand at the same positions.
    Documents that the mix doesn't take are left out, and so are those without words.
    """
    sizes = docs.select("doc_id", F.struct("source", n_words().alias("size")).alias("s")).groupBy("doc_id").agg(F.min("s").alias("s")).select("doc_id", "s.*")
    at = training_positions(sizes, schedules, most).where(F.size("positions") > 0).select(F.col("doc_id").alias("_id"), "positions")
    rows = packed(docs.drop("mix_position"))
    return (
        rows.join(at, F.col("doc.doc_id").eqNullSafe(F.col("_id")))
        .select("doc.*", F.explode("positions").alias("mix_position"))
        .orderBy("mix_position", "doc_id")
    )
