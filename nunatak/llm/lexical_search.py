"""The best documents for many queries at once, by the words they share.

A document's score for a query is a sum over the query's terms. Queries share terms, so sums
over shared sets of terms are made once for each document: terms that stand in the same
queries are added up first; then the two sums that most queries have in common are replaced
by their own sum, again and again. Queries end up as sums of a few such parts. Queries are
taken in blocks of bounded size, and every block is scored against all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.llm.text import read
from nunatak.session import scratch_path

#: Queries of a block.
QUERIES = 512
#: Sums that are looked at for shared pairs, those of most queries first, and in how many queries a pair must be.
MINED, SHARED = 1024, 4
#: Numbers held at once for the sums of a slice of documents.
CELLS = 1 << 22
#: Tasks that rank a query's documents before the last one does.
SPREAD = 64

_LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII, in order, with A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


@dataclass
class SharedSums:
    """How queries are made of shared sums. Part k is the sum of the terms with ``part`` k, later parts are sums of two earlier ones."""

    part: np.ndarray
    pairs: list[tuple[int, int]]
    queries: list[np.ndarray]

    @classmethod
    def of(cls, queries: list[set[int]], n_terms: int) -> SharedSums:
        """From the terms of each query, numbers under ``n_terms``."""
        holders: list[list[int]] = [[] for _ in range(n_terms)]
        for q, found in enumerate(queries):
            for t in found:
                holders[t].append(q)
        numbers: dict[tuple[int, ...], int] = {}
        part = np.array([numbers.setdefault(tuple(h), len(numbers)) for h in holders], np.int64)
        uses = [set() for _ in queries]
        for held, k in numbers.items():
            for q in held:
                uses[q].add(k)
        by_use = sorted((held for held in numbers if len(held) >= SHARED), key=len, reverse=True)[:MINED]
        mined = [numbers[held] for held in by_use]
        has = np.zeros((len(queries), 2 * len(mined)), np.float32)
        for column, held in enumerate(by_use):
            has[list(held), column] = 1
        common = np.triu(has.T @ has, 1)
        pairs = []
        while len(mined) < has.shape[1]:
            i, j = divmod(int(common.argmax()), len(common))
            if common[i, j] < SHARED:
                break
            new = len(mined)
            both = has[:, i] * has[:, j]
            for q in np.flatnonzero(both):
                uses[q] -= {mined[i], mined[j]}
                uses[q].add(len(numbers) + len(pairs))
            pairs.append((mined[i], mined[j]))
            mined.append(len(numbers) + len(pairs) - 1)
            has[:, new] = both
            has[:, [i, j]] -= both[:, None]
            for k in (i, j, new):
                row = both @ has if k == new else has[:, k] @ has
                common[k, k + 1 :], common[:k, k] = row[k + 1 :], row[:k]
        return cls(part, pairs, [np.sort(np.fromiter(u, np.int64, len(u))) for u in uses])

    def totals(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, n_docs: int) -> np.ndarray:
        """The sum of each query's values in each document, from the ``value`` of every ``term`` in every ``doc``."""
        leaves = int(self.part.max()) + 1 if len(self.part) else 0
        sums = np.zeros((leaves + len(self.pairs), n_docs), np.int64)
        np.add.at(sums, (self.part[term], doc), value)
        for k, (i, j) in enumerate(self.pairs, leaves):
            np.add(sums[i], sums[j], out=sums[k])
        return np.stack([sums[q].sum(axis=0) for q in self.queries])


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Every row of ``docs`` with its number of terms ``n``, the numbers of its ``terms`` that are in ``vocabulary``, and how often each occurs; stored."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size = sent.value.get, len(sent.value)
        for batch in batches:
            found = [terms(t.as_py()) for t in batch.column("text")]
            n = np.fromiter(map(len, found), np.int64, len(found))
            at = np.fromiter(map(number, chain.from_iterable(found), repeat(size)), np.int64, n.sum())
            both, times = np.unique((np.repeat(np.arange(len(n)), n) * (size + 1) + at), return_counts=True)
            doc, term = np.divmod(both, size + 1)
            known = term < size
            ends = pa.array(np.searchsorted(doc[known], np.arange(len(n) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[known].astype(np.int32))) for x in (term, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], names=["doc_id", "n", "terms", "times"])

    path = scratch_path(docs.sparkSession, "terms")
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ids.mapInArrow(of, "doc_id long, n long, terms array<int>, times array<int>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` highest scores of each query, equal ones by ``doc``."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    order = order[place < top]
    return query[place < top], doc[order], score[order]


def _scored(counted: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """The ``top`` documents of each query in each part of ``counted``: ``query``, ``doc_id``, ``score``."""
    sent = counted.sparkSession.sparkContext.broadcast((sums, weights))
    step = max(1, CELLS // (len(weights) + len(sums.pairs)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = sent.value
        best = (np.zeros(0, np.int64),) * 3
        for batch in batches:
            for part in (batch.slice(at, step) for at in range(0, len(batch), step)):
                doc_id, n, lists, times = part.columns
                doc, n = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy()), n.to_numpy()
                m = 50 + 50 * n * n_docs // n_terms
                term, tf = lists.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                total = sums.totals(doc, term, weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc])), len(part))
                least = np.zeros(len(total), np.int64)  # below it a document can't be among the best any more
                full = np.flatnonzero(np.bincount(best[0], minlength=len(total)) >= top)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
                query, at = np.nonzero((total > 0) & (total >= least[:, None]))
                found = query, doc_id.to_numpy()[at], total[query, at]
                best = _best(*map(np.concatenate, zip(best, found)), top)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], names=["query", "doc_id", "score"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(of, "query long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Ids and terms of the items, some at a time. Rows that share an id are one item with the terms of all."""
    rows = items.groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")).orderBy("item_id")
    block = []
    for r in rows.toLocalIterator():
        block.append((r.item_id, set(terms(r.text))))
        if len(block) == QUERIES:
            yield block
            block = []
    if block:
        yield block


def best_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Rare terms weigh more, and repeats of a term count less and less, also in longer documents. Equal scores are ranked
    by ``doc_id``. Null texts have no terms. Rows without a ``doc_id`` count for how rare terms are, and aren't ranked.
    Repeated rows of ``docs`` are ranked each.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items):
        vocabulary: dict[bytes, int] = defaultdict(lambda: len(vocabulary))
        queries = [{vocabulary[t] for t in sorted(found)} for _, found in block]
        counted = _counted(docs, dict(vocabulary))
        n_docs, n_terms = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = dict(counted.select(F.explode("terms").alias("t")).groupBy("t").count().toArrow().to_pandas().itertuples(index=False))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(k, 0) + 1))) for k in range(len(vocabulary))], np.int64)
        found = _scored(counted, SharedSums.of(queries, len(vocabulary)), weights, n_docs, max(1, n_terms), top)
        for by in (["query", F.pmod(F.col("doc_id"), F.lit(SPREAD))], ["query"]):
            order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(k, i) for k, (i, _) in enumerate(block)], "query long, item_id long")
        out = out.union(found.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return out


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that are closest to each benchmark item by their words."""
    return best_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))
