"""Quality rules as a ledger of bits.

Every rule is evaluated once per document. A document's failures are one number with a
bit per rule, kept beside the measurements, so that another policy, or the question what
one rule alone removes, needs the ledger only and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.text import bound, packed, read, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rules by name, in the order of their bits. A rule holds its condition for failure over the measurements.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "exclamations": "10 * n_exclamations > 2 * n_words",
    "stutter": "10 * n_stutters > 3 * n_words",
}
BASE = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A version of what counts: a document is rejected if it fails any of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


POLICIES = {
    "1": Policy("1", BASE),
    "2": Policy("2", tuple(RULES)),
}


def _repeated_words(w: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text.

    Windows are compared by their 64-bit hashes. Where some are equal, hashes are sorted
    with their places, those with an equal neighbour stay, and the lengths of what they
    cover are added up in the order of their places.
    """
    hashes = bound(
        F.transform(w, lambda x: F.xxhash64(x)),
        lambda h: F.when(
            F.size(h) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )

    def covered(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
        again = bound(placed, lambda s: F.filter(s, lambda x, i: same(F.get(s, i - 1), x) | same(F.get(s, i + 1), x)))
        places = F.sort_array(F.transform(again, lambda x: x["at"]))
        return F.aggregate(
            places,
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    return bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and failures of every document.

    Returns ``doc`` (the input's columns as a struct), the measurements as long columns and
    ``failures``, a long with bit k set if the k-th of RULES failed. A null text counts as
    an empty one: it has no words and fails ``few_words``. Repeated rows stay repeated.
    """
    t = F.coalesce(F.col("doc")[text], F.lit(""))
    kept = lambda chars: F.length(F.regexp_replace(t, f"[^{chars}]+", ""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = packed(docs).select("doc", words(t).alias("w"), lines.alias("l"))
    measured = split.select(
        "doc",
        *[
            c.cast("long").alias(n)
            for n, c in {
                "n_words": F.size("w"),
                "word_chars": F.length(F.array_join("w", "")),
                "n_symbols": kept(SYMBOLS.replace("&", r"\&")),
                "n_lines": F.size("l"),
                "n_dup_lines": F.size("l") - F.size(F.array_distinct("l")),
                "n_repeat_words": _repeated_words(F.col("w")),
                "n_capitals": kept(r"\p{Lu}"),
                "n_exclamations": kept("!"),
                "n_stutters": F.size(bound(F.col("w"), lambda w: F.filter(w, lambda x, i: F.get(w, i - 1) == x))),
            }.items()
        ],
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def passes(policy: Policy) -> Column:
    """Whether a ledger's row passes ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` removes: ``rule``, ``n_failed`` and ``n_only``, the documents that no other rule removes.

    ``rows`` is a ledger. Its failures are counted by value first, at most one row for each
    combination of rules. An empty ledger gives a row of zeros for each rule.
    """
    masked = F.col("failures").bitwiseAND(F.lit(policy.mask).cast("long"))
    counts = rows.groupBy(masked.alias("f")).agg(F.count(F.lit(1)).alias("n"))
    bit = {r: 1 << list(RULES).index(r) for r in policy.rules}
    sums = [
        F.struct(
            F.lit(r).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("f").bitwiseAND(F.lit(b).cast("long")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("f") == b, F.col("n"))), F.lit(0)).alias("n_only"),
        )
        for r, b in bit.items()
    ]
    return counts.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of every document, the outcome of the two base rules and the verdict of the current policy."""
    return ledger(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(POLICIES["1"])).alias("base_failed"), passes(POLICIES["2"]).alias("kept"), "failures",
    )


def accepted(docs: DataFrame, policy: Policy = POLICIES["2"]) -> DataFrame:
    """The documents that pass ``policy``, with all their columns."""
    return ledger(docs).where(passes(policy)).select("doc.*")
