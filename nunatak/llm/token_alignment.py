"""How two vocabularies cut the same texts: where their tokens end together, and which tokens belong together.

Copies of a text are brought together by the whole text, and each distinct text is cut and
aligned once. Its pairs of tokens count as often as the text occurs. Two tokens that end
together both end with the bytes before that place, so that one ends with all of the other:
all vocabularies have fewer such pairs than bytes in their tokens, however many texts there
are. Their counts are therefore small enough to be sent to every worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.text import read
from nunatak.llm.token_counts import byte_letters
from nunatak.session import scratch_path

#: How byte-level vocabularies split a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")


class Aligner:
    """Cuts texts by a byte-level vocabulary (a), from the text of its JSON file, and by a sentencepiece model (b)."""

    def __init__(self, definition: str, model: bytes) -> None:
        d = json.loads(definition)
        kind = d["pre_tokenizer"] or {}
        if d["model"]["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind.get("add_prefix_space") or d["normalizer"]:
            raise ValueError("only byte-level byte-pair vocabularies without a normalizer are known")
        byte = {letter: k for k, letter in enumerate(byte_letters())}
        special = {t["content"] for t in d["added_tokens"]}
        ids = {t: k for t, k in d["model"]["vocab"].items() if t not in special}
        made = [ids["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in d["model"]["merges"]]
        if made != sorted(made):
            raise ValueError("tokens must be numbered in the order of their merges")
        ranks = {bytes(byte[c] for c in t): k for t, k in ids.items()}
        self.a = tiktoken.Encoding("a", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.size_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(t) for t in ranks]
        self.size_b = np.array([len(t) for t in self.bytes_b])
        # every id as it stands inside a group, then as the last of its side
        self.written = [f"{k}{end}".encode() for n, last in ((len(self.size_a), "|"), (len(self.size_b), ";")) for end in (",", last) for k in range(n)]

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of both sides, and the places in each where tokens end together. Nothing if a side doesn't give back the text."""
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        data = b" " + text.encode("utf-8", "replace")
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != data or self.a.decode_bytes(a) != data:
            return (np.zeros(0, np.int64),) * 4
        a, b = np.array(a), np.array(b)
        ends = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        return a, b, *np.intersect1d(*ends, assume_unique=True, return_indices=True)[1:]

    def groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> bytes:
        """Tokens between common ends, like ``a1,a2|b1;a3|b2,b3``."""
        if not len(a):
            return b""
        n, m = len(self.size_a), len(self.size_b)
        a, b = a.copy(), b + 2 * n
        a[last_a] += n
        b[last_b] += m
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.repeat(np.r_[0, last_b[:-1] + 1], np.diff(last_a, prepend=-1))] = a
        out[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b
        return b"".join(map(self.written.__getitem__, out.tolist()))[:-1]


@lru_cache(1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _text_key() -> list:
    return [F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")]


def aligned_texts(docs: DataFrame, definition: str, model: bytes, shown: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Every distinct text, named by 128 bits, cut and aligned once, and stored.

    ``copies`` is how often it occurs, ``groups`` what ``shown`` makes of its groups of tokens, ``pairs`` the linked ids as
    numbers (see pair_counts) and ``times`` how often each is linked in it. Null texts have no row.
    """
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                a, b, last_a, last_b = found = aligner.align(text.as_py())
                pairs, times = np.unique(a[last_a] * len(aligner.size_b) + b[last_b], return_counts=True)
                rows.append((len(a), len(b), len(last_a), len(last_a), shown(aligner.groups(*found)), pairs, times))
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=[*batch.schema.names[1:], *NUMBERS, "groups", "pairs", "times"])

    texts = docs.where("text is not null").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select("text", *_text_key(), "copies")
    path = scratch_path(docs.sparkSession, "aligned")
    schema = "high long, low long, copies long, " + ", ".join(f"{k} long" for k in NUMBERS) + ", groups string, pairs array<long>, times array<long>"
    texts.mapInArrow(of, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often a pair of tokens is linked in all texts: ``pair``, that is the first id times the size of the second vocabulary plus the second id, and ``n``."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for copies, pairs, times in (b.columns for b in batches):
            found, at = np.unique(pairs.flatten().to_numpy(), return_inverse=True)
            n = np.zeros(len(found), np.int64)
            np.add.at(n, at, times.flatten().to_numpy() * np.repeat(copies.to_numpy(), pairs.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pair", "n"])

    return aligned.select("copies", "pairs", "times").mapInArrow(of, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def token_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """``a``, ``b``, ``n`` and ``best``: whether no other token is linked with ``b`` more often."""
    found = pair_counts(aligned).select(F.expr(f"pair div {size_b}").alias("a"), (F.col("pair") % size_b).alias("b"), "n")
    return found.join(found.groupBy("b").agg(F.max("n").alias("most")), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment(docs: DataFrame, definition: str, model: bytes, shown: Callable[[bytes], str] = bytes.decode) -> DataFrame:
    """Every document with the measures of its text: ``doc_id``, NUMBERS, ``n_best``, ``count_sum`` and ``groups``.

    ``n_best`` counts the links whose pair is the most frequent one of its second token, and ``count_sum`` adds up how
    often each link's pair occurs in all texts. Null and empty texts, and those that a vocabulary can't give back, have
    no tokens. Repeated rows stay repeated and count as often as they occur.
    """
    spark = docs.sparkSession
    aligned = aligned_texts(docs, definition, model, shown)
    size_b = len(_aligner(definition, model).size_b)
    counts = pair_counts(aligned).toArrow().sort_by("pair")
    pair, n = (counts.column(k).to_numpy() for k in ("pair", "n"))
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, pair % size_b, n)
    sent = spark.sparkContext.broadcast((pair, n, n == most[pair % size_b]))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = sent.value
        for batch in batches:
            *kept, pairs, times = batch.columns
            at, k = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy()
            ends = np.cumsum(pairs.value_lengths().to_numpy())
            totals = [np.diff(np.r_[0, np.cumsum(x)][np.r_[0, ends]]) for x in (best[at] * k, n[at] * k)]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, totals)], names=[*batch.schema.names[:-2], "n_best", "count_sum"])

    measures = aligned.select("high", "low", *NUMBERS, "groups", "pairs", "times").mapInArrow(
        of, "high long, low long, " + ", ".join(f"{k} long" for k in NUMBERS) + ", groups string, n_best long, count_sum long"
    )
    zero = lambda k: F.coalesce(k, F.lit(0).cast("long")).alias(k)
    # null texts have hashes too, but no row to meet
    return docs.select("doc_id", *_text_key()).join(measures, ["high", "low"], "left").select(
        "doc_id", *map(zero, (*NUMBERS, "n_best", "count_sum")), F.coalesce("groups", F.lit("")).alias("groups")
    )


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How two public vocabularies of the folder ``folder`` cut every document, with a hash of the groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as g:
        definition, model = f.read(), g.read()
    found = alignment(read(spark, root, "documents"), definition, model, lambda groups: hashlib.sha256(groups).hexdigest() if groups else "")
    return found.withColumnRenamed("groups", "groups_sha256")
