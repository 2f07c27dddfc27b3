"""Every byte covered by a string of 100 bytes that also starts earlier in the corpus.

All strings of a text that share the same smallest 48 bytes, by hash, form a block; equal
strings lie in blocks with the same 48 bytes at the same distance. Blocks that are equal as a
whole repeat as a whole. Where blocks share the 48 bytes but differ, which is so at the
ends of a repeat, the blocks' bytes are brought together and their strings compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.spans import PARTS, Parts, batch_repeats, by_document, parts, repeats, without
from nunatak.llm.text import bound, read
from nunatak.session import reliable_checkpoint

LENGTH, ANCHOR = 100, 48
#: Blocks whose strings are compared at once.
BLOCKS = 1 << 15
#: Places looked at together; the lower bits of a hash make room for one.
SLICE, PLACE = 1 << 18, np.uint64((1 << 19) - 1)

_A, _B, _C, _D = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))


def _powers(base: int) -> np.ndarray:
    out = np.full(SLICE + 2 * LENGTH, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * factor
    return x ^ (x >> np.uint64(29))


def _eights(data: bytes) -> np.ndarray:
    """The number made of the eight bytes from each place on."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,)).astype(np.uint64)


def _hashes(eights: np.ndarray, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes from ``first`` on."""
    sums = np.r_[np.uint64(0), np.cumsum(_mixed(eights, _C) * _UP[: len(eights)], dtype=np.uint64)]
    return _mixed((sums[first + size - 7] - sums[first]) * _DOWN[first], _D)


def _blocks(data: bytes) -> Parts:
    """Hash of the shared bytes, hash of the block, and the bytes of its strings, for a slice of a text."""
    eights = _eights(data)
    anchors = eights[: len(eights) - ANCHOR + 8]
    for k in range(8, ANCHOR, 8):
        anchors = _mixed(anchors, _A) + eights[k : k + len(anchors)] * _B
    anchors = _mixed(anchors, _C)
    width = LENGTH - ANCHOR + 1
    n = len(data) - LENGTH + 1
    marked = np.full(-(-len(anchors) // width) * width, np.uint64(2**64 - 1))
    marked[: len(anchors)] = (anchors & ~PLACE) | np.arange(len(anchors), dtype=np.uint64)
    rows = marked.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & PLACE).astype(np.int64)
    start = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
    end = np.r_[start[1:], n] - 1 + LENGTH
    place = least[start]
    inside = ((place - start) * 1000 + end - start).astype(np.uint64)
    return anchors[place], _hashes(eights, start, end - start) + inside * _A, start, end


def blocks(data: bytes) -> Parts:
    """The blocks of a whole text."""
    found = []
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        key, other, start, end = _blocks(data[at : at + SLICE + LENGTH - 1])
        found.append((key, other, start + at, end + at))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.zeros(0, np.uint64) for _ in range(4))


def _strings(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Document, two hashes, start and end of every string of LENGTH bytes in blocks of bytes."""
    doc, start, size = (rows.column(k).to_numpy() for k in ("doc_id", "start", "size"))
    found = []
    for at in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(np.cumsum(size) // (SLICE // 2))) + 1):
        data = b"".join(rows.column("data").slice(at[0], len(at)).to_pylist())
        n = size[at] - LENGTH + 1
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = inside + np.repeat(np.cumsum(size[at]) - size[at], n)
        eights = _eights(data)
        second = _mixed(eights[first] * _A + eights[first + 40] * _B + eights[first + LENGTH - 8], _C) + _hashes(_mixed(eights, _B), first, LENGTH)
        begin = inside + np.repeat(start[at], n)
        found.append((np.repeat(doc[at], n), _hashes(eights, first, LENGTH).view(np.int64), second.view(np.int64), begin, begin + LENGTH))
    return tuple(np.concatenate(c) for c in zip(*found))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of sorted blocks that repeat others with the same key.

    Where a key has more blocks than are held at once, strings that are the first of their part are returned
    too, to be compared between parts.
    """
    held: list[pa.RecordBatch] = []
    split = None  # the key whose blocks don't fit

    def known(rows: pa.Table, all_of_them: bool) -> Iterator[pa.RecordBatch]:
        if len(rows):
            found = batch_repeats(*_strings(rows))
            yield found if all_of_them else found.filter(found.column("known"))

    def done(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        common = pa.array(rows.column("key").to_numpy() == split) if split is not None else pa.array(np.zeros(len(rows), bool))
        yield from known(rows.filter(common), True)
        yield from known(rows.filter(pc.invert(common)), False)

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < BLOCKS:
            continue
        rows = pa.Table.from_batches(held)
        key = rows.column("key").to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if not last:
            split, last = key[-1], len(key)
        yield from done(rows.slice(0, last))
        held = rows.slice(last).to_batches()
    if held:
        yield from done(pa.Table.from_batches(held))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Where strings of LENGTH bytes repeat earlier ones: ``doc_id``, ``start`` and ``end`` in bytes, with overlaps.

    Earlier means a smaller ``doc_id``, or an earlier place in the same text. Rows that share a
    ``doc_id`` count as one document; rows without an id or a text are not looked at.
    """
    docs = docs.select("doc_id", "text")
    found = reliable_checkpoint(repeats(parts(docs, blocks), others=True))
    open_ends = by_document(found.where("not repeated"), "key")
    # joined as in without(), so that texts are dealt out once for both
    asked = docs.join(open_ends, F.col("doc_id").eqNullSafe(F.col("_id")))
    size = lambda s: s["end"] - s["start"]
    cut = lambda data: F.transform("spans", lambda s: F.struct(s["key"].alias("key"), s["start"].alias("start"), size(s).alias("size"), F.substring(data, (s["start"] + 1).cast("int"), size(s).cast("int")).alias("data")))
    ends = asked.select("doc_id", F.inline(bound(F.col("text").cast("binary"), cut)))
    compared = ends.repartition("key").sortWithinPartitions("key").mapInArrow(_compared, PARTS)
    return found.where("repeated").select("doc_id", "start", "end").union(repeats(compared).select("doc_id", "start", "end"))


def document_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed of every document, and the hash of what is left."""
    docs = read(spark, root, "documents")
    return without(docs, repeated_strings(docs)).drop("kept")
