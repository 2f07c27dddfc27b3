"""Token counts of byte-level byte-pair vocabularies, without making the tokens.

A piece of text starts as one symbol per byte. Adjacent pairs wait in a heap by the rank
of their merge; the lowest one is merged until no known pair is left. Symbols form a
linked list, so that a merge touches its neighbours only and a piece of n bytes takes
n log n steps, however long it is. The count is the number of bytes less that of merges.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.text import read

#: How byte-level vocabularies split a text before merging: contractions, letters, digits, other signs, white space.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Pieces whose counts a worker process remembers.
REMEMBERED = 1 << 19
#: Bits of the second symbol in the number of a pair, and what stands where a symbol was merged into the one before.
PAIR, GONE = 24, -1


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else the next one from U+0100."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in prints else chr(next(rest)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary in ``definition``, the text of its JSON file, gives them.

    Special tokens inside a text count as one token each.
    """

    def __init__(self, definition: str) -> None:
        d = json.loads(definition)
        kind = d["pre_tokenizer"] or {}
        if d["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or d["normalizer"]:
            raise ValueError("only byte-level byte-pair vocabularies without a normalizer are known")
        # a symbol is a number: the byte, or 256 and the rank of the merge that makes it
        number = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.ranks: dict[int, int] = {}
        for rank, merge in enumerate(d["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[number[a] << PAIR | number[b]] = rank
            number.setdefault(a + b, 256 + rank)
        special = sorted((t["content"] for t in d["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(PIECES).findall
        self.piece = lru_cache(REMEMBERED)(self.merge)

    def merge(self, piece: str) -> int:
        """Tokens of one piece."""
        at = list(piece.encode())
        n, rank = len(at), self.ranks.get
        heap = [r * n + i for i in range(n - 1) if (r := rank(at[i] << PAIR | at[i + 1])) is not None]
        if not heap:
            return n
        heapify(heap)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        at.append(GONE)
        count = n
        while heap:
            r, i = divmod(heappop(heap), n)
            j = right[i]
            a = at[i]
            if a < 0 or at[j] < 0 or rank(a << PAIR | at[j]) != r:
                continue  # one of the two has been merged meanwhile
            at[i], at[j] = a, _ = r + 256, GONE
            right[i] = k = right[j]
            count -= 1
            if k < n:
                left[k] = i
                if (r := rank(a << PAIR | at[k])) is not None:
                    heappush(heap, r * n + i)
            if (h := left[i]) >= 0 and (r := rank(at[h] << PAIR | a)) is not None:
                heappush(heap, r * n + h)
        return count

    def count(self, text: str) -> int:
        """Tokens of ``text``."""
        if self.special is None:
            return sum(map(self.piece, self.pieces(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.piece, self.pieces(p))) for p in parts)


@lru_cache(1)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def n_tokens(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Tokens of each whole text by the vocabulary file at the path ``vocabulary``; 0 for null or empty texts.

    The file, whose size doesn't depend on the data, is read once here and sent to the workers.
    """
    with open(vocabulary, encoding="utf-8") as f:
        sent = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(_counter(sent.value).count)

    return counted(F.coalesce(text, F.lit("")))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (
        read(spark, root, "documents")
        .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), n_tokens(spark, F.col("text"), path).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
