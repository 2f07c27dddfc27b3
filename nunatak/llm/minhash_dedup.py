"""Near-duplicate documents by MinHash, confirmed on whole sets of shingles.

A text is the set of its runs of a few words. For each of many universal hash functions the
smallest value over the set is kept; two sets have the same one as often as they have shingles
in common. Minima are joined into bands, and texts that agree in a band are candidates. One bit
of every minimum makes a signature, and a bitmap of the set shows how many shingles differ at
least. Both rule out nearly all others before sets are compared.
Copies count as one text throughout, so that a large group of them costs one candidate.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.components import connected_components
from nunatak.llm.text import packed, read
from nunatak.session import reliable_checkpoint

#: Words of a shingle, and the share of shingles in common, in hundredths, from which on texts are near.
SIZE, PERCENT = 5, 85
#: Two sets with 85 % in common agree in none of the bands once in four million pairs.
BANDS, ROWS = 32, 6
#: Of the 192 bits of two such signatures 14 differ on average, and more than 37 once in ten million pairs.
BITS = 37
#: Bits of the bitmap in which every shingle turns one. Two bitmaps never differ in more bits than their sets in shingles.
PLACES = 2048
#: Shingles hashed by all functions at once.
AT_ONCE = 1024

_random = np.random.default_rng(1)
_FACTOR, _SHIFT = (_random.integers(0, 1 << 64, (BANDS * ROWS, 1), np.uint64) for _ in range(2))
_FACTOR |= np.uint64(1)


def shingles(text: str, size: int = SIZE) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, sorted; A to Z are lower-cased. Fewer words are one shingle."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    runs = map(b" ".join, zip(*[words[k:] for k in range(size)])) if len(words) >= size else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), np.uint64))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over ``found``."""
    least = np.full(BANDS * ROWS, np.uint64(2**64 - 1))
    for at in range(0, len(found), AT_ONCE):
        values = found[at : at + AT_ONCE] * _FACTOR
        values += _SHIFT
        np.minimum(least, values.min(axis=1), out=least)
    return least


def sketches(text: Column, size: int = SIZE) -> Column:
    """``n`` shingles, 128 bits ``high`` and ``low`` that name the set, its ``signature``, its bitmap ``odd`` and the hash of each of its ``bands``."""

    @F.pandas_udf("n long, high long, low long, signature array<long>, odd array<long>, bands array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = shingles(t, size)
            high, low = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8").tolist()
            if not len(found):
                rows.append((0, high, low, [], [], []))
                continue
            least = minima(found)
            bands = np.array([xxhash.xxh64_intdigest(b.tobytes(), k) for k, b in enumerate(least.reshape(BANDS, ROWS))], np.uint64)
            odd = np.bincount((found % np.uint64(PLACES)).astype(np.int64), minlength=PLACES) & 1
            bits = [np.packbits(x.astype(np.uint8)).view("<i8") for x in (least & np.uint64(1), odd)]
            rows.append((len(found), high, low, *bits, bands.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "high", "low", "signature", "odd", "bands"])

    return of(F.coalesce(text, F.lit("")))


def _differing(bits: str, n: int, a: str, b: str) -> str:
    """In how many of ``n`` bits two sets' columns ``bits`` differ."""
    return "(" + " + ".join(f"bit_count({a}.{bits}[{k}] ^ {b}.{bits}[{k}])" for k in range(n // 64)) + ")"


def _alike(a: str, b: str) -> str:
    """Whether the sizes, signatures and bitmaps of two sets allow them to be near.

    Sets of n and m shingles with a share s in common differ in (1 - s) / (1 + s) * (n + m) of them.
    """
    sizes = f"100 * least({a}.n, {b}.n) >= {PERCENT} * greatest({a}.n, {b}.n)"
    differ = f"{100 + PERCENT} * {_differing('odd', PLACES, a, b)} <= {100 - PERCENT} * ({a}.n + {b}.n)"
    return f"{sizes} and {_differing('signature', BANDS * ROWS, a, b)} <= {BITS} and {differ}"


def _near(pairs: DataFrame, docs: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """Those of ``pairs``, of nodes ``a`` and ``b``, whose whole sets have PERCENT of their shingles in common."""

    @F.pandas_udf("array<long>")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, size).view(np.int64))

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(sets.select("node", "at"), "node").select("node", "at.*")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_text")).where("text is not null")
    same = texts["doc_id"].eqNullSafe(asked["doc_id"]) & (texts["_text"] == asked["text"])
    whole = texts.join(asked, same).select("node", texts["text"]).dropDuplicates(["node"])
    whole = reliable_checkpoint(whole.select("node", of("text").alias("found")))
    side = lambda k: whole.select(F.col("node").alias(k), F.col("found").alias(f"of_{k}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    near = 100 * both >= PERCENT * (F.size("of_a") + F.size("of_b") - both)
    return reliable_checkpoint(pairs.join(side("b"), "b").join(side("a"), "a").where(near).select("a", "b"))


def near_links(sets: DataFrame, docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Links that connect all near sets: ``a``, ``b``.

    In each band every set is held against the first one, and the closest of these firsts is compared. What is
    still apart after that is held against all others of its bands.
    """
    keys = sets.select("node", F.explode("bands").alias("key"))
    several = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last").select("key", "first")
    shared = reliable_checkpoint(keys.join(several, "key"))
    about = sets.select("node", "n", "signature", "odd")
    firsts = shared.where("first != node").select("first", "node").distinct()
    alike = firsts.alias("p").join(about.alias("x"), F.expr("p.first = x.node")).join(about.alias("y"), F.expr(f"p.node = y.node and {_alike('x', 'y')}"))
    closest = F.expr(f"min_by(x.node, struct({_differing('odd', PLACES, 'x', 'y')}, x.node))").alias("a")
    links = _near(reliable_checkpoint(alike.groupBy(F.col("y.node").alias("b")).agg(closest).select("a", "b")), docs, sets, size)
    groups = connected_components(links).select("node", "component")
    rows = shared.select("key", "node").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    apart = rows.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most").select("key")
    rows = reliable_checkpoint(rows.join(apart, "key").join(about, "node").select("key", "node", "group", "n", "signature", "odd"))
    rest = rows.alias("x").join(rows.alias("y"), F.expr(f"x.key = y.key and x.group < y.group and {_alike('x', 'y')}"))
    rest = reliable_checkpoint(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    return links.union(_near(rest, docs, sets, size))


def near_duplicates(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Every document with the size of its set and its group: ``doc_id``, ``n_shingles``, ``component_id``.

    Texts are near if their sets of runs of ``size`` words have PERCENT hundredths in common, and a group is what
    links connect, named by its smallest ``doc_id``. Texts that are null or have no word are linked with nothing.
    Repeated rows stay repeated. Rows without a ``doc_id`` link others, and have a null ``component_id`` if no row of their group has an id.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("text"), sketches(F.col("text"), size).alias("s")).select("doc_id", "text", "s.*")
    found = reliable_checkpoint(found)
    one = found.where("n > 0").groupBy("high", "low").agg(F.min("doc_id").alias("doc_id"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text", "n", "signature", "odd", "bands")).alias("r"))
    one = one.select("high", "low", "doc_id", F.struct("r.doc_id", "r.text").alias("at"), "r.n", "r.signature", "r.odd", "r.bands")
    sets = reliable_checkpoint(one.withColumn("node", F.monotonically_increasing_id()))
    grouped = sets.select("high", "low", "node", "doc_id").join(connected_components(near_links(sets, docs, size)), "node", "left")
    grouped = reliable_checkpoint(grouped.select("high", "low", "doc_id", F.coalesce("component", "node").alias("group")))
    names = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "group").select("high", "low", "component_id")
    rows = found.select("doc_id", F.col("n").alias("n_shingles"), "high", "low").join(named, ["high", "low"], "left")
    return rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def first_of_families(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest ``doc_id``; rows without an id don't stay."""
    kept = near_duplicates(docs, size).where("doc_id = component_id").select(F.col("doc_id").alias("_id")).distinct()
    return packed(docs).join(kept, F.col("doc.doc_id") == F.col("_id"), "left_semi").select("doc.*")
