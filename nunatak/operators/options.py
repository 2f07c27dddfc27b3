"""Layered option sets per model run, in long form (run_id, layer, pos, key, value).

A later layer wins; within a layer a later position wins; keys keep the order in which
they were first seen. Per-run groups are bounded by the options of one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_keys(layers: DataFrame, col: str = "opt_key") -> DataFrame:
    return layers.withColumn(col, F.trim(F.col(col)))


def merge_layers(layers: DataFrame, run: str = "run_id", layer: str = "layer") -> DataFrame:
    """One row per (run, key): value of the highest (layer, pos), least pos of the key."""
    order = F.struct(F.col(layer), F.col("pos"))
    return layers.groupBy(run, "opt_key").agg(
        F.max_by("opt_value", order).alias("opt_value"),
        F.min("pos").alias("first_pos"),
        F.max(layer).alias("from_layer"),
    )


def option_item(key="opt_key", value="opt_value") -> Column:
    """Command-line item '-key value'."""
    return F.concat(F.lit("-"), F.col(key), F.lit(" "), F.col(value))


def render_options(merged: DataFrame, run: str = "run_id") -> DataFrame:
    """One row per run: items '-key value' in ascending first position, joined by blanks."""
    g = merged.groupBy(run).agg(
        F.array_sort(F.collect_list(F.struct(F.col("first_pos"), option_item().alias("item")))).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("n_options"),
    )
    return g.select(run, F.array_join(F.transform("_items", lambda s: s["item"]), " ").alias("args"), "n_options")


def unknown_keys(layers: DataFrame, master: DataFrame, run: str = "run_id") -> DataFrame:
    """Keys used per run that are not in the master list, with how many rows carry them."""
    known = master.select(F.trim("opt_key").alias("opt_key")).distinct()
    return layers.join(known, "opt_key", "left_anti").groupBy(run, "opt_key").agg(F.count(F.lit(1)).alias("n_rows"))


def key_order(layers: DataFrame, run: str = "run_id") -> DataFrame:
    """Per run the distinct keys ordered by first appearance."""
    first = layers.groupBy(run, "opt_key").agg(F.min("pos").alias("p"))
    g = first.groupBy(run).agg(F.array_sort(F.collect_list(F.struct("p", "opt_key"))).alias("_k"))
    keys = F.transform("_k", lambda s: s["opt_key"])
    return g.select(run, keys.alias("keys"), F.size(keys).cast("int").alias("n_keys"))


def map_values(c, mapping: dict) -> Column:
    """Lookup with the input as default."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.try_element_at(m, x), x)


def preset_lookup(choices: DataFrame, presets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(options, unknown): presets of each (run, kind, choice) and choices with no preset.

    ``choices`` holds (run_id, kind, choice); ``presets`` (kind, choice, ...) is small
    and broadcast.
    """
    p = F.broadcast(presets)
    return choices.join(p, ["kind", "choice"]), choices.join(p.select("kind", "choice").distinct(), ["kind", "choice"], "left_anti")


def distinct_in_order(df: DataFrame, key: Column | str, pos: str) -> DataFrame:
    """First occurrence of each key (by position, null first), in position order.

    Copies of a key collapse in each map task, so that a frequent key never lands whole in one task.
    """
    k = F.col(key) if isinstance(key, str) else key
    row = F.struct(F.col(pos).alias("pos"), F.struct(*df.columns).alias("row"))
    return df.groupBy(k.alias("_key")).agg(F.min(row).alias("_first")).select("_first.row.*").orderBy(pos)
