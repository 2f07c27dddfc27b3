"""The full option set of every model run: presets, computed options and the run's own ones, merged in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.missing import clean_label
from nunatak.operators.options import trim_keys
from nunatak.plans.ensembles import ensemble_table_clean, normalize_run_id, parameter_options
from nunatak.plans.grids import grid_size_at_resolution
from nunatak.plans.presets import FRONTAL_MELT_SUFFIX
from nunatak.sources.tables import read_table

#: Kinds of options in merge order, each with the choice of a run that names none. The climate is a column of the run.
KINDS = {
    "general": "standard",
    "grid": "500",
    "stress_balance": "hybrid",
    "climate": None,
    "hydrology": "diffuse",
    "calving": "afloat",
    "scalar": "monthly",
    "spatial": "basic",
}
GENERAL, GRID, PARAMETERS, CLIMATE, CALVING, SCALAR = 0, 1, 2, 3, 5, 6
#: Order of the sets within a layer. Parameters are the exception: their presets come last.
PRESET, COMPUTED, OWN, LATE_PRESET = 0, 1, 2, 3
OWN_PARAMETERS = 0


def run_choices(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, climate_file, frontal_melt, choices): the choice of each kind, in merge order, of every accepted run."""
    runs = ensemble_table_clean(spark, root)
    named = read_table(spark, root, "run_choices").groupBy(normalize_run_id("run_id").alias("run_id")).agg(
        *[F.max(F.when(clean_label("kind") == k, clean_label("choice"))).alias(f"{k}_choice") for k in [*KINDS, "frontal_melt"]]
    )
    choices = [
        F.struct(F.lit(n).alias("layer"), F.lit(kind).alias("kind"), F.coalesce(f"{kind}_choice", F.lit(default) if default else F.col("climate")).alias("choice"))
        for n, (kind, default) in enumerate(KINDS.items())
    ]
    melt = F.coalesce(F.col("frontal_melt_choice") == "yes", F.lit(False))
    return runs.join(named, "run_id", "left").select("run_id", "climate_file", melt.alias("frontal_melt"), F.array(*choices).alias("choices"))


def _known_choices(presets: DataFrame) -> DataFrame:
    return presets.select("kind", "choice").distinct()


def unknown_run_choices(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, kind, choice) of choices that no preset has; such runs have no option set."""
    chosen = run_choices(spark, root).select("run_id", F.inline("choices"))
    return chosen.join(_known_choices(_presets(spark, root)), ["kind", "choice"], "left_anti").select("run_id", "kind", "choice")


def _presets(spark: SparkSession, root: str) -> DataFrame:
    return trim_keys(read_table(spark, root, "option_presets")).withColumns({"kind": clean_label("kind"), "choice": clean_label("choice")})


def _option(layer: int | Column, part: int | Column, pos: int | Column, key: str | Column, value: Column, number: Column | None = None) -> Column:
    as_column = lambda v: v if isinstance(v, Column) else F.lit(v)
    return F.struct(
        as_column(layer).alias("layer"), as_column(part).alias("part"), as_column(pos).alias("pos"), as_column(key).alias("opt_key"),
        value.cast("string").alias("opt_value"), (F.lit(None) if number is None else number).cast("double").alias("param_value"),
    )


def run_option_set(spark: SparkSession, root: str) -> DataFrame:
    """One row per run and option key: the value that wins, its layer, and whether the key is a known one.

    Every source of options becomes rows with a place (layer, set within the layer, position);
    one aggregation keeps the last. Parameters stay numbers, in ``param_value``.
    """
    presets = _presets(spark, root)
    chosen = run_choices(spark, root)
    unknown = chosen.select("run_id", F.inline("choices")).join(_known_choices(presets), ["kind", "choice"], "left_anti")
    runs = chosen.join(unknown.select("run_id"), "run_id", "left_anti")

    melts = F.col("frontal_melt") & (F.col("layer") == CALVING) & (F.col("opt_key") == "front.methods")
    value = F.when(melts, F.concat("opt_value", F.lit(FRONTAL_MELT_SUFFIX))).otherwise(F.col("opt_value"))
    part = F.when(F.col("layer") == PARAMETERS, LATE_PRESET).otherwise(PRESET)
    from_presets = runs.select("run_id", "frontal_melt", F.inline("choices")).join(presets, ["kind", "choice"]).select(
        "run_id", _option(F.col("layer"), part, F.col("pos"), F.col("opt_key"), value).alias("o")
    )

    sizes = grid_size_at_resolution(spark, root).select(F.col("res").cast("string").alias("grid"), "nx", "ny")
    grid = F.col("choices")[GRID]["choice"]
    file = F.concat(F.lit("icecap_g"), "grid", F.lit("m_id_"), "run_id", F.lit("_1980_2016.nc"))
    computed = runs.withColumn("grid", grid).join(sizes, "grid", "left").select("run_id", F.explode(F.array(
        _option(GENERAL, COMPUTED, 0, "output.file", file),
        _option(GRID, COMPUTED, 0, "grid.Mx", F.col("nx")),
        _option(GRID, COMPUTED, 1, "grid.My", F.col("ny")),
        _option(CLIMATE, COMPUTED, 0, "surface.file", F.col("climate_file")),
        _option(SCALAR, COMPUTED, 0, "output.ts.file", F.concat(F.lit("ts_"), file)),
    )).alias("o"))

    of_runs = lambda df: df.join(runs.select("run_id"), "run_id", "left_semi")
    parameters = of_runs(parameter_options(ensemble_table_clean(spark, root))).select(
        "run_id", _option(PARAMETERS, COMPUTED, F.col("map_pos"), F.col("opt_key"), F.lit(None), F.col("value")).alias("o")
    )
    own_part = F.when(F.col("layer") == PARAMETERS, OWN_PARAMETERS).otherwise(OWN)
    own = of_runs(trim_keys(read_table(spark, root, "option_layers")).withColumn("run_id", normalize_run_id("run_id"))).select(
        "run_id", _option(F.col("layer"), own_part, F.col("pos"), F.col("opt_key"), F.col("opt_value")).alias("o")
    )

    options = from_presets.unionByName(computed).unionByName(parameters).unionByName(own)
    place = F.struct(*[F.col(f"o.{c}").alias(c) for c in ("layer", "part", "pos", "opt_value", "param_value")])
    last = options.groupBy("run_id", F.col("o.opt_key").alias("opt_key")).agg(F.max(place).alias("last"))
    known = read_table(spark, root, "option_keys").select(F.trim("opt_key").alias("opt_key"), F.lit(True).alias("is_known")).distinct()
    return last.join(known, "opt_key", "left").select(
        "run_id", "opt_key", "last.opt_value", "last.param_value", "last.layer", F.coalesce("is_known", F.lit(False)).alias("known")
    )
