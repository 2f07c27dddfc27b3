"""What the corpus operators mean by a word, and how they keep a caller's columns apart from their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.session import table_path

#: Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it inside a lambda."""
    return F.transform(F.array(value), use)[0]


def packed(docs: DataFrame, name: str = "doc") -> DataFrame:
    """``docs`` as one struct column, so that added columns can't clash with the caller's."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias(name))
