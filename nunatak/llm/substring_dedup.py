"""Passages that repeat anywhere in a corpus, found by content-defined chunks.

A gear hash rolls over the bytes of a text. Where its upper bits are zero, a chunk ends.
The hash depends on the last 64 bytes only, so chunks meet again soon after an insertion
and the same passage gives the same chunks wherever it stands. Chunks are compared by digest.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession

from nunatak.llm.spans import Parts, parts, repeats, without
from nunatak.llm.text import read

#: Least and most bytes of a chunk, and the bits that are zero at its end: chunks have about 64 bytes.
LEAST, MOST, ZEROS = 32, 1024, 5
#: Repeated chunks in a row are removed from this many bytes on. Shorter ones may be common phrases, unless they are the whole text.
PASSAGE = 64

_GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, np.uint64)


def gear(data: bytes) -> np.ndarray:
    """The gear hash after each byte: hash = 2 * hash + number of the byte, for all places at once by doubling."""
    h = _GEAR[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8, 16, 32):
        h[span:] += h[:-span] << np.uint64(span) if len(h) > span else 0
    return h


def chunks(data: bytes) -> Parts:
    """Digest in two halves, start and end of each chunk."""
    ends, last = [], 0
    for end in (np.flatnonzero(gear(data) >> np.uint64(64 - ZEROS) == 0) + 1).tolist():
        while end - last > MOST:
            last += MOST
            ends.append(last)
        if end - last >= LEAST:
            last = end
            ends.append(end)
    while len(data) - last > MOST:
        last += MOST
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    digest = b"".join(xxhash.xxh3_128_digest(data[a:b]) for a, b in zip([0, *ends], ends))
    halves = np.frombuffer(digest, np.uint64).reshape(-1, 2)
    return halves[:, 0].copy(), halves[:, 1].copy(), np.array([0, *ends[:-1]])[: len(ends)], np.array(ends, np.int64)


def without_repeated_passages(docs: DataFrame, least: int = PASSAGE) -> DataFrame:
    """Every document without the chunks that occur earlier: ``doc_id``, counts, ``kept_sha256`` and ``kept``.

    Earlier means a smaller ``doc_id`` or an earlier place. Null texts are empty. Rows that share a
    ``doc_id`` count as one document; rows without one keep their whole text.
    """
    return without(docs, repeats(parts(docs.select("doc_id", "text"), chunks)), least)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what is left of it once repeated passages are gone."""
    return without_repeated_passages(read(spark, root, "documents"))
