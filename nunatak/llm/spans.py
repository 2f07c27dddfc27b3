"""Parts of texts that occur more than once in a corpus, found by their hashes, and the texts without them.

A part is ``key`` and ``other``, together a hash of 128 bits, with its ``doc_id`` and the bytes
``start`` to ``end`` that a repeat covers. The first occurrence, by ``doc_id`` and ``start``, stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = "key long, other long, doc_id long, start long, end long, known boolean"
#: Bytes of text from which on the parts of a batch are compared among themselves.
BATCH_BYTES = 4 << 20
Parts = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def batch_repeats(doc: np.ndarray, key: np.ndarray, other: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """The parts, with those that repeat an earlier one of the same batch marked as known and joined where they touch.

    However common a part is, one row for each batch is left to be compared with others.
    """
    order = np.lexsort((start, doc, other, key))
    k, o = key[order], other[order]
    new = np.r_[True, (k[1:] != k[:-1]) | (o[1:] != o[:-1])] if len(order) else np.zeros(0, bool)
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    known = np.zeros(len(order), bool)
    known[order] = (doc[first] != doc[order]) | (start[first] != start[order])
    place = np.lexsort((start, doc))
    at, d, s, e = place[known[place]], doc[place][known[place]], start[place][known[place]], end[place][known[place]]
    if len(at):
        begins = np.r_[True, (d[1:] != d[:-1]) | (s[1:] > e[:-1])]
        heads = np.flatnonzero(begins)
        d, s, e = d[heads], s[heads], np.maximum.reduceat(e, heads)
    rest = ~known
    spread = (d * 0x9E3779B1 + s).astype(np.int64)
    columns = [np.r_[key[rest], spread], np.r_[other[rest], spread], np.r_[doc[rest], d], np.r_[start[rest], s], np.r_[end[rest], e], np.r_[np.zeros(rest.sum(), bool), np.ones(len(d), bool)]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "other", "doc_id", "start", "end", "known"])


def parts(docs: DataFrame, split: Callable[..., Parts]) -> DataFrame:
    """The parts of all texts. ``split`` gets a text's bytes, and further columns of ``docs``, and returns key, other, start and end."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return batch_repeats(*[np.concatenate(c) for c in zip(*held)])

        for batch in batches:
            doc_id, text, *more = batch.columns
            for i in range(len(batch)):
                data = text[i].as_py().encode("utf-8", "replace")
                key, other, start, end = split(data, *[m[i] for m in more])
                held.append((np.full(len(key), doc_id[i].as_py(), np.int64), key.view(np.int64), other.view(np.int64), start.astype(np.int64), end.astype(np.int64)))
                size += len(data)
                if size >= BATCH_BYTES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.where("doc_id is not null and text is not null").mapInArrow(of, PARTS)


def repeats(found: DataFrame, others: bool = False) -> DataFrame:
    """Parts that repeat an earlier one: ``doc_id``, ``start``, ``end`` and ``repeated``, which is true.

    With ``others``, also first occurrences whose ``key`` has more than one ``other``; for these ``repeated`` is false.
    They come with ``key``.
    """
    found = found.repartition("key")
    at = F.struct("doc_id", "start")
    same = Window.partitionBy("key", "other").orderBy("doc_id", "start")
    repeated = F.col("known") | (F.first(at).over(same) != at)
    rows = found.withColumn("repeated", repeated)
    if others:
        key = Window.partitionBy("key")
        rows = rows.withColumn("several", F.min("other").over(key) != F.max("other").over(key)).where("repeated or several")
    else:
        rows = rows.where("repeated")
    return rows.select(*["key"][: int(others)], "doc_id", "start", "end", "repeated")


def by_document(spans: DataFrame, *more: str) -> DataFrame:
    """``_id`` and ``spans``, an array of start, end and the columns ``more``, for each document that has any."""
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", *more)).alias("spans")).select(F.col("doc_id").alias("_id"), "spans")


def _removed(spans: list | np.ndarray | None, size: int, least: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, without those under ``least`` bytes that leave some of the text."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in (spans if spans is not None else ())):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        elif end > start:
            joined.append([start, end])
    return [(a, b) for a, b in joined if b - a >= least or b - a == size]


def cut(text: Column, spans: Column, least: int = 1) -> Column:
    """``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and ``kept``, the text without ``spans``.

    Null texts are empty. ``kept`` leaves out characters of which only a part is left; the hash is that of all bytes left.
    """

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
    def of(texts: pd.Series, all_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, spans in zip(texts, all_spans):
            data = t.encode("utf-8", "replace")
            gone = _removed(spans, len(data), least)
            ends = [0, *[x for s in gone for x in s], len(data)]
            left = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2]))
            rows.append((len(data), len(data) - len(left), len(gone), hashlib.sha256(left).hexdigest(), left.decode("utf-8", "ignore") if gone else t))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return of(F.coalesce(text, F.lit("")), spans)


def without(docs: DataFrame, spans: DataFrame, least: int = 1) -> DataFrame:
    """``doc_id`` and the columns of cut() for every row of ``docs``; ``spans`` has ``doc_id``, ``start`` and ``end``."""
    rows = docs.select("doc_id", "text").join(by_document(spans), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return rows.select("doc_id", cut(F.col("text"), F.col("spans"), least).alias("c")).select("doc_id", "c.*")
