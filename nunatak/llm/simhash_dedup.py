"""Near-duplicate documents by SimHash.

Fingerprints that differ in a few bits agree in most of some equal blocks. Each distinct
fingerprint is sent once for every choice of such blocks, and those that agree there form
a group. Inside a group they are sorted by their rank in the Gray code, which puts similar
ones side by side, and indexed by a tree: a node holds the bits that all below it share and
its parent doesn't. A search adds up the differences on its way down and leaves a whole
branch as soon as they are too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.components import connected_components
from nunatak.llm.text import packed, read
from nunatak.session import reliable_checkpoint

SEED = 42
#: Children of a node.
FAN = 16
#: Blocks that must be equal. With 64 bits and 2 differing, 3 of 5 blocks are 38 or 39 bits.
EQUAL_BLOCKS = 3
#: Fingerprints searched for at once, and rows from which on a batch is searched.
AT_ONCE, ROWS = 4096, 200_000

_BYTE_AT = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str, size: int = 3) -> int:
    """The SimHash of the shingles of ``size`` words, as a signed number.

    A to Z are lower-cased. Fewer words are one shingle; no words give 0. A bit is set if
    more than half of the shingles' XXH64 have it.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(size)])) if len(words) >= size else [b" ".join(words)]
    n = max(1, len(words) - size + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros((8, 8), np.int64)
    for part in np.split(hashes, range(1 << 16, n, 1 << 16)):
        seen = np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048).reshape(8, 256)
        ones += seen @ _BITS
    return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = 3) -> Column:
    """The fingerprint of each whole text; 0 for null."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, size)).astype("int64")

    return of(F.coalesce(text, F.lit("")))


def gray_rank(bits: Column) -> Column:
    """The place of ``bits`` in the Gray code, where neighbours differ in one bit."""
    for step in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, step))
    return bits


def block_masks(distance: int) -> list[int]:
    """Masks of which one at least covers only equal bits if at most ``distance`` bits of 64 differ."""
    n = distance + EQUAL_BLOCKS
    ends = [64 * k // n for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]
    return [sum(c) for c in combinations(blocks, EQUAL_BLOCKS)]


class GrayIndex:
    """Groups of fingerprints, each in Gray order, with a tree over every group."""

    def __init__(self, group: np.ndarray, bits: np.ndarray) -> None:
        self.bits, self.levels = bits, []
        both, either = bits, bits
        while True:
            new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            self.levels.append([both, ~(both ^ either), None])
            if len(new) == len(group) and len(self.levels) > 1:
                break
            place = np.arange(len(group)) - np.repeat(new, np.diff(np.r_[new, len(group)]))
            start = np.flatnonzero(place % FAN == 0)
            both, either, group = np.bitwise_and.reduceat(both, start), np.bitwise_or.reduceat(either, start), group[start]
            self.levels[-1][2] = np.r_[start, len(place)]
        for lower, upper in zip(self.levels, self.levels[1:]):
            lower[1] &= ~np.repeat(upper[1], np.diff(lower[2]))  # what the parent shares is counted there

    def near(self, asked: np.ndarray, top: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places (asked, other) in a group that differ in at most ``distance`` bits; ``top``: the group of each."""
        node, gone = top, np.bitwise_count((self.bits[asked] ^ self.levels[-1][0][top]) & self.levels[-1][1][top]).astype(np.int64)
        for value, own, ends in reversed(self.levels[:-1]):
            n = ends[node + 1] - ends[node]
            child = np.repeat(ends[node] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
            asked, gone = np.repeat(asked, n), np.repeat(gone, n)
            gone = gone + np.bitwise_count((self.bits[asked] ^ value[child]) & own[child])
            stay = gone <= distance
            asked, node, gone = asked[stay], child[stay], gone[stay]
        return asked, node


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, where each place points to the first of its group, after linking ``a`` and ``b``."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != (label := label[label])).any():
            pass
    return label


def _linked(rows: pa.Table, distance: int) -> pa.RecordBatch:
    """For each fingerprint that isn't the first of its linked ones in its group: its node and that of the first."""
    choice, key, bits, node = (rows.column(k).to_numpy() for k in ("choice", "key", "bits", "node"))
    group = np.cumsum(np.r_[0, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])])
    several = np.bincount(group)[group] > 1
    bits, node, group = bits[several].view(np.uint64), node[several], group[several]
    label = np.arange(len(bits))
    if len(bits):
        group = np.cumsum(np.r_[0, group[1:] != group[:-1]])
        index = GrayIndex(group, bits)
        for at in np.split(label.copy(), range(AT_ONCE, len(bits), AT_ONCE)):
            label = _join(label, *index.near(at, group[at], distance))
    other = label != np.arange(len(label))
    return pa.RecordBatch.from_arrays([pa.array(node[other]), pa.array(node[label[other]])], names=["a", "b"])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other: ``a``, ``b``.

    ``prints`` has distinct ``bits`` and a long ``node`` for each. Members of a group that are
    linked, also through others, get one link each, to the first of them.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in block_masks(distance)])
    keys = prints.select("bits", "node", F.posexplode(masks).alias("choice", "_mask")).withColumn("key", F.col("bits").bitwiseAND(F.col("_mask")))
    keys = keys.select("choice", "key", "bits", "node").repartition("choice", "key").sortWithinPartitions("choice", "key", gray_rank(F.col("bits")))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < ROWS:
                continue
            rows = pa.Table.from_batches(held)
            choice, key = rows.column("choice").to_numpy(), rows.column("key").to_numpy()
            last = int(np.flatnonzero((choice != choice[-1]) | (key != key[-1]))[-1]) + 1 if choice[0] != choice[-1] or key[0] != key[-1] else 0
            if last:  # the last group may go on in the next batch
                yield _linked(rows.slice(0, last), distance)
            held = rows.slice(last).to_batches()
        if held:
            yield _linked(pa.Table.from_batches(held), distance)

    return keys.mapInArrow(searched, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """Every document with its fingerprint and its group: ``doc_id``, ``bits``, ``component_id``.

    Documents are linked if their fingerprints over shingles of ``size`` words differ in at
    most ``distance`` bits; a group is what links connect, named by its smallest ``doc_id``.
    Texts without words have fingerprint 0 and are linked like others. Repeated rows stay
    repeated. Rows with a null ``doc_id`` get a null ``component_id`` if none in their group has one.
    """
    prints = reliable_checkpoint(docs.select("doc_id", fingerprints(F.col("text"), size).alias("bits")))
    firsts = reliable_checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = connected_components(near_links(firsts.where(F.col("node").isNotNull()), distance))
    named = firsts.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest ``doc_id`` stays, once for repeated rows.

    Of groups in which no row has a ``doc_id``, one row stays for each fingerprint.
    """
    firsts = near_duplicates(docs, size, distance).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    firsts = reliable_checkpoint(firsts.groupBy(F.col("doc_id").alias("_id"), F.when(F.col("doc_id").isNull(), F.col("bits")).alias("_bits")).agg(F.count(F.lit(1)).alias("n")))
    rows, named = packed(docs), F.col("doc.doc_id") == F.col("_id")
    one = F.min_by("doc", F.xxhash64("doc.text")).alias("doc")
    once = rows.join(firsts.where("n = 1"), named, "left_semi")
    repeated = rows.join(firsts.where("n > 1"), named).groupBy("_id").agg(one).select("doc")
    unnamed = rows.where("doc.doc_id is null").withColumn("_print", fingerprints(F.col("doc.text"), size))
    unnamed = unnamed.join(firsts.where("_id is null"), F.col("_print") == F.col("_bits")).groupBy("_print").agg(one).select("doc")
    return once.union(repeated).union(unnamed).select("doc.*")
