"""Which pages to keep by their address: rules first, then what is linked with whom.

Trust starts at hosts that a rule allows and follows links, distrust starts at hosts that
a rule blocks and goes against them, since who links to a bad host is suspect. Both are
personalised PageRanks over the hosts' links. Everything here is made of SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.llm.text import ascii_lower, read
from nunatak.session import reliable_checkpoint


class Rule(NamedTuple):
    """``verdict`` for pages whose host is, or lies below, the part of ``where`` before its first slash, and whose path starts with the rest."""

    verdict: str
    where: str

    @property
    def host(self) -> str:
        return self.where.partition("/")[0]

    @property
    def path(self) -> str:
        return self.where[len(self.host) :]

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: Share of a rank that moves on with each step, and the steps: what is left then moves less than a tenth.
DAMPING, STEPS, CUT = 0.85, 15, 5

_URL = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of ``url``; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, _URL, 2)), F.regexp_extract(url, _URL, 3)


def judged(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path`` and the longest fitting rule with its verdict, or nulls."""
    host, path = parts(F.col("url"))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.where)):  # the last one tried first
        found = F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.where).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return pages.select("page_id", host.alias("host"), path.alias("path")).select("page_id", "host", "path", found.alias("_r")).select("page_id", "host", "path", "_r.*")


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``, the pages of a host that link to another one.

    A host and the domain right above it, if that has pages too, belong to one site and
    count as linked both ways.
    """
    host, _ = parts(F.col("url"))
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), ascii_lower))
    links = pages.select(host.alias("source"), F.explode(targets).alias("target")).groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    hosts = pages.select(host.alias("target")).distinct()
    above = hosts.select(F.col("target").alias("source"), F.regexp_extract("target", r"^[^.]+\.(.+)$", 1).alias("target")).join(hosts, "target", "left_semi")
    both = F.explode(F.array(F.struct("source", "target"), F.struct(F.col("target").alias("source"), F.col("source").alias("target"))))
    site = above.select(both.alias("l")).select("l.*", F.lit(1).cast("long").alias("n"))
    return links.union(site).where("source != target and source != '' and target != ''").groupBy("source", "target").agg(F.sum("n").alias("n"))


def propagated(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host``, ``trust`` and ``distrust``, each with a sum of 1 if it has seeds.

    ``links`` as from host_links. ``seeds`` has ``walk`` (trust or distrust), ``host`` and a
    positive ``weight``. Rank that reaches a host without links starts again at the seeds.
    """
    ways = F.explode(F.array(
        F.struct(F.lit("trust").alias("walk"), F.col("source").alias("host"), F.col("target").alias("to"), "n"),
        F.struct(F.lit("distrust").alias("walk"), F.col("target").alias("host"), F.col("source").alias("to"), "n"),
    ))
    steps = links.select(ways.alias("w")).select("w.*")
    out = steps.groupBy("walk", "host").agg(F.sum("n").alias("all"))
    steps = reliable_checkpoint(steps.join(out, ["walk", "host"]).select("walk", "host", "to", (F.col("n") / F.col("all")).alias("share")))
    total = seeds.groupBy("walk").agg(F.sum("weight").alias("all"))
    start = reliable_checkpoint(seeds.join(total, "walk").select("walk", "host", (F.col("weight") / F.col("all")).alias("rank")))
    rank = start
    for step in range(1, STEPS + 1):
        moved = rank.join(steps, ["walk", "host"]).select("walk", F.col("to").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        rank = moved.union(start.withColumn("rank", (1 - DAMPING) * F.col("rank"))).groupBy("walk", "host").agg(F.sum("rank").alias("rank"))
        if step % CUT == 0:
            rank = reliable_checkpoint(rank)
    kept = rank.groupBy("walk").agg(F.sum("rank").alias("all"))
    share = lambda walk: F.coalesce(F.sum(F.when(F.col("walk") == walk, F.col("rank") / F.col("all"))), F.lit(0.0)).alias(walk)
    return rank.join(kept, "walk").groupBy("host").agg(share("trust"), share("distrust"))


def filtered_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every page with ``host``, ``path``, its ``rule``, if any, and a ``verdict``, allow or block.

    Without a rule, a page is blocked if its host has a larger share of all distrust than of
    all trust. Trust starts at hosts in proportion to their pages that a rule allows, distrust
    at those of which a rule blocks every path. Hosts that no link ties to either are allowed.
    Null and odd addresses have an empty host, which is allowed unless a rule fits.
    """
    found = judged(pages, rules)
    whole = [r.where for r in rules if r.verdict == "block" and r.path in ("", "/")]
    walk = F.when(F.col("verdict") == "allow", "trust").when(F.col("rule").isin(whole), "distrust")
    seeds = found.select(walk.alias("walk"), "host").where("walk is not null and host != ''").groupBy("walk", "host").agg(F.count(F.lit(1)).alias("weight"))
    ranks = propagated(host_links(pages), seeds)
    suspect = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return found.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", suspect).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its host, path, rule and verdict."""
    return filtered_pages(read(spark, root, "pages"))
