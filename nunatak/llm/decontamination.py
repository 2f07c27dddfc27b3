"""Passages of benchmark items inside documents.

A window as long as an item slides over a document. Windows and items have SimHashes over
their shingles of five words. An index over blocks of these hashes finds every item within
the given number of bits of a window; the similarity of their weighted shingles, counted
exactly, confirms the match. Windows that share no shingle with any item can't match and
get no hash.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.text import packed, read

SHINGLE, SIMILARITY = 5, 0.8
#: At a similarity of 0.8 two hashes differ in 10 of 64 bits on average, with a deviation of 3.
DISTANCE, BLOCKS = 22, 8
#: Items in one index. More items take more passes over the documents.
AT_ONCE = 8192

_SIGNS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def plain_words(text: str) -> list[bytes]:
    """Words in lower case, without signs."""
    return text.lower().encode("utf-8", "replace").translate(_SIGNS).split()


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _bits(codes: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each code."""
    return np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _prints(ones: np.ndarray, n: np.ndarray | int) -> np.ndarray:
    return np.packbits(ones * 2 > n, axis=1, bitorder="little").view(np.uint64).ravel()


class _Items:
    """Items whose shingles have ``size`` words: SHINGLE, or all the words of a shorter item."""

    def __init__(self, size: int, items: list[tuple[int, np.ndarray]]) -> None:
        self.size, self.ids = size, [i for i, _ in items]
        codes = [self.codes(w) for _, w in items]
        self.n_words = np.array([len(w) for _, w in items])
        self.counts = [Counter(c.tolist()) for c in codes]
        self.prints = np.concatenate([_prints(_bits(c).sum(0, dtype=np.int64)[None], len(c)) for c in codes])
        self.lengths: dict[int, set[int]] = defaultdict(set)
        for c, n in zip(codes, self.n_words.tolist()):
            for x in c.tolist():
                self.lengths[x].add(n)
        self.known = np.array(sorted(self.lengths), np.uint64)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= DISTANCE // BLOCKS
        self.table = [np.packbits(near[:, block], axis=1) for block in self.prints.view(np.uint8).reshape(-1, BLOCKS).T]

    def codes(self, words: np.ndarray) -> np.ndarray:
        n = len(words) - self.size + 1
        return _mixed(reduce(np.add, (words[k : n + k] * _FACTORS[k] for k in range(self.size)))) if n > 0 else np.zeros(0, np.uint64)

    def find(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Matches in a document: item, similarity, first word and number of words; the best window for each item."""
        codes = self.codes(words)
        at = np.searchsorted(self.known, codes).clip(max=len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == codes)
        if not len(hits):
            return
        starts: dict[int, list[int]] = defaultdict(list)
        for p, code in zip(hits.tolist(), codes[hits].tolist()):
            for n in self.lengths[code]:
                starts[n].append(p)
        best: dict[int, tuple[float, int, int]] = {}
        for n, places in starts.items():
            width, last = n - self.size + 1, max(0, len(words) - n)
            first = np.unique((np.array(places)[:, None] - np.arange(width)).clip(0, last))
            for part in np.split(first, range(1024, len(first), 1024)):
                self._compare(codes, part, n, width, best)
        for item, (similarity, start, n) in best.items():
            yield self.ids[item], similarity, start, n

    def _compare(self, codes: np.ndarray, first: np.ndarray, n: int, width: int, best: dict) -> None:
        end = np.minimum(first + width, len(codes))
        used = np.unique(np.minimum(first[:, None] + np.arange(width), len(codes) - 1))
        sums = np.vstack([np.zeros((1, 64), np.int64), np.cumsum(_bits(codes[used]), axis=0, dtype=np.int64)])
        ones = sums[np.searchsorted(used, end - 1) + 1] - sums[np.searchsorted(used, first)]
        prints = _prints(ones, (end - first)[:, None])
        near = reduce(np.bitwise_or, (t[b] for t, b in zip(self.table, prints.view(np.uint8).reshape(-1, BLOCKS).T)))
        window, item = np.nonzero(np.unpackbits(near, axis=1, count=len(self.ids)) & (self.n_words == n))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= DISTANCE
        for w, i in zip(window[close].tolist(), item[close].tolist()):
            a, b = Counter(codes[first[w] : end[w]].tolist()), self.counts[i]
            shared = (a & b).total()
            similarity = shared / (a.total() + b.total() - shared)
            if similarity >= SIMILARITY and similarity > best.get(i, (0.0,))[0]:
                best[i] = similarity, int(first[w]), n


class ItemIndex:
    """Benchmark items by their words."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.word: dict[bytes, int] = {}
        sizes: dict[int, list] = defaultdict(list)
        for item, text in items:
            if words := plain_words(text or ""):
                numbers = np.array([self.word.setdefault(w, len(self.word) + 1) for w in words], np.uint64)
                sizes[min(SHINGLE, len(words))].append((item, numbers))
        self.groups = [_Items(k, v) for k, v in sizes.items()]

    def find(self, text: str) -> list[tuple[int, float, int, int]]:
        words = plain_words(text)
        numbers = np.fromiter(map(self.word.get, words, repeat(0)), np.uint64, len(words))
        return [m for g in self.groups for m in g.find(numbers)]


def passages(spark: SparkSession, text: Column, items: list[tuple[int, str]]) -> Column:
    """Arrays ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the items found in each text."""
    sent = spark.sparkContext.broadcast(ItemIndex(items))
    names = ["item_id", "similarity", "first_word", "n_words"]

    @F.pandas_udf("item_id array<long>, similarity array<double>, first_word array<long>, n_words array<long>")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [sent.value.find(t) for t in texts]
        return pd.DataFrame({n: [[m[k] for m in r] for r in rows] for k, n in enumerate(names)})

    return found(F.coalesce(text, F.lit("")))


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of AT_ONCE items with an id and a text."""
    block: list[tuple[int, str]] = []
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == AT_ONCE:
            yield block
            block = []
    if block:
        yield block


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each item found in each document: ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of its best window.

    Shingles are SHINGLE words, or all words of a shorter item, and weigh as often as they
    occur. Items and documents without words match nothing. Repeated rows give repeated matches.
    """
    spark = docs.sparkSession
    blocks = [docs.select("doc_id", passages(spark, F.col("text"), b).alias("m")) for b in item_blocks(items)]
    if not blocks:
        blocks = [docs.limit(0).select("doc_id", passages(spark, F.col("text"), []).alias("m"))]
    zipped = F.arrays_zip(*[F.col(f"m.{n}").alias(n) for n in ("item_id", "similarity", "first_word", "n_words")])
    return reduce(DataFrame.union, blocks).select("doc_id", F.inline(zipped))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    rows = packed(docs)
    for block in item_blocks(items):
        rows = rows.where(F.size(passages(docs.sparkSession, F.col("doc.text"), block)["item_id"]) == 0)
    return rows.select("doc.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))
