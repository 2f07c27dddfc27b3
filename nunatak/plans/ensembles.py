"""Ensembles of model runs and their layered option sets.

The ensemble table is cleaned into one validated row per run, parameters are drawn by
Latin hypercube or bootstrapped from posterior samples, and every run's option layers
are merged and rendered as a command line. Small dimension tables (distribution
sets, master key list, presets) are broadcast; everything per run stays grouped by
run, so no group grows beyond the options of one run.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.operators.ensemble import add_defaults, bootstrap_rows, duplicate_names, inverse_cdf_uniform, latin_hypercube, to_wide
from nunatak.operators.options import key_order, merge_layers, render_options, trim_keys, unknown_keys
from nunatak.operators.sobol import normal_quantile, sobol
from nunatak.plans.presets import DEFAULT_CHOICES, preset_rows
from nunatak.functions.naming import run_id_text
from nunatak.sources.tables import read_table

PARAMS = [
    "a_glen",
    "sia_n",
    "pseudo_plastic_q",
    "z_min",
    "z_max",
    "phi_min",
    "phi_max",
    "till_effective_fraction_overburden",
    "pseudo_plastic_uthreshold",
]
ACCEPTED_CLIMATES = ["given_flux", "degree_day", "elevation_lapse"]
DEFAULT_SET = "till-calib"
POSTERIOR_PARAMS = ["a_glen", "sia_n", "pseudo_plastic_q", "z_min", "z_max"]
POSTERIOR_ORDER = [*POSTERIOR_PARAMS, "phi_min", "phi_max", "till_effective_fraction_overburden", "pseudo_plastic_uthreshold"]

# Ensemble column -> model option key, in mapping order (one column may feed two keys).
PARAM_OPTIONS = [
    ("a_glen", "flow.softness.constant"),
    ("sia_n", "flow.sia.exponent"),
    ("sia_n", "flow.ssa.exponent"),
    ("pseudo_plastic_q", "basal.q.value"),
    ("pseudo_plastic_uthreshold", "basal.q.threshold"),
    ("till_effective_fraction_overburden", "basal.till.fraction"),
    ("phi_min", "basal.till.phi_min"),
    ("phi_max", "basal.till.phi_max"),
    ("z_min", "basal.till.bed_min"),
    ("z_max", "basal.till.bed_max"),
]
PARAM_LAYER = 2.5
DRAW_ORDER = [
    "a_glen",
    "sia_n",
    "pseudo_plastic_q",
    "till_effective_fraction_overburden",
    "pseudo_plastic_uthreshold",
    "z_min",
    "z_max",
    "phi_min",
    "phi_max",
    "climate",
    "climate_file",
]


# ---------------------------------------------------------------------- run ids
def normalize_run_id(c) -> Column:
    """Trimmed id; integer-valued numbers ('123', '123.0') become their integer text."""
    return run_id_text(c)


# --------------------------------------------------------------- specification sets
def param_set(specs: DataFrame, set_name: str) -> tuple[dict, dict]:
    """(uniform {param: (loc, scale)}, defaults {param: value}) of a distribution set.

    A set has one row per parameter, each of which becomes a column of the ensemble, so
    it is brought to the driver as literals of the plan.
    """
    rows = specs.where(F.col("set_name") == set_name).collect()
    uniform, defaults = {}, {}
    for r in rows:
        if r["kind"] == "uniform":
            uniform[r["param"]] = (r["loc"], r["scale"])
        elif r["kind"] == "default":
            defaults[r["param"]] = _number_or_text(r["default_value"])
    return uniform, defaults


def _number_or_text(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return v


def _ordered(names) -> list[str]:
    names = list(names)
    return [p for p in DRAW_ORDER if p in names] + sorted(p for p in names if p not in DRAW_ORDER)


# ------------------------------------------------------------------------ cleaning
def clean_ensemble(runs: DataFrame, defaults: dict) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) tables of the ensemble.

    Rows are compared after normalising the id and the climate and giving null parameters
    their defaults; exact repeats count once. A rejected climate or a run id that still has
    differing rows sends the rows to quarantine with a reason.
    """
    filled = {p: F.coalesce(F.col(p), F.lit(float(defaults[p]))) for p in PARAMS if isinstance(defaults.get(p), float)}
    df = runs.select(
        normalize_run_id("id").alias("run_id"),
        F.lower(F.trim("climate")).alias("climate"),
        "climate_file",
        *[filled.get(p, F.col(p)).alias(p) for p in PARAMS],
    ).distinct()
    # distinct variants per run id: an aggregate joined back (partial counts before the
    # shuffle, and a hot id is split by the adaptive skew join) rather than a window
    # that would hold every row of one id in one task
    variants = df.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    df = df.join(variants, "run_id")
    accepted = F.col("climate").isin(*ACCEPTED_CLIMATES)
    reason = F.when(F.col("_n") > 1, F.lit("conflicting run_id")).when(~accepted, F.lit("climate not accepted"))
    df = df.withColumn("reason", reason).drop("_n")
    quarantine = df.where(F.col("reason").isNotNull())
    clean = df.where(F.col("reason").isNull()).drop("reason")
    return clean.select("run_id", "climate", "climate_file", *PARAMS), quarantine


def _clean_runs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    _, defaults = param_set(read_table(spark, root, "param_specs"), DEFAULT_SET)
    return clean_ensemble(read_table(spark, root, "ensemble_runs"), defaults)


def ensemble_table_clean(spark: SparkSession, root: str) -> DataFrame:
    """One validated row per run: normalised id, accepted climate, defaults filled."""
    return _clean_runs(spark, root)[0]


def ensemble_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble rows left out of the clean table, with the reason."""
    return _clean_runs(spark, root)[1]


def write_clean_ensemble(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the clean ensemble table and its quarantine under ``out_dir``."""
    clean, quarantine = _clean_runs(spark, root)
    base = out_dir.rstrip("/")
    paths = {"clean": f"{base}/ensemble", "quarantine": f"{base}/quarantine"}
    clean.write.mode("overwrite").parquet(paths["clean"])
    quarantine.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


# ----------------------------------------------------------------------- drawing
def draw_ensemble(spark: SparkSession, specs: DataFrame, set_name: str, n: int, seed: int = 0, skip=()) -> DataFrame:
    """Latin hypercube over the set's uniform parameters plus the set's other defaults."""
    uniform, defaults = param_set(specs, set_name)
    drawn = [p for p in _ordered(uniform) if p not in skip]
    dists = spark.createDataFrame([(p, *uniform[p]) for p in drawn], "param string, loc double, scale double")
    long = inverse_cdf_uniform(latin_hypercube(spark, drawn, n, seed), dists)
    wide = to_wide(long, drawn)
    if not drawn:
        wide = spark.range(n).select(F.col("id").cast("int").alias("id"))
    extra = {k: v for k, v in defaults.items() if k not in uniform and k not in skip}
    wide = add_defaults(wide, extra)
    return wide.select("id", *drawn, *_ordered(extra))


def latin_hypercube_draw(spark: SparkSession, root: str, set_name: str = DEFAULT_SET, n: int = 10, seed: int = 0) -> DataFrame:
    """An ensemble drawn by Latin hypercube over a distribution set, with its defaults."""
    return draw_ensemble(spark, read_table(spark, root, "param_specs"), set_name, n, seed)


def posterior_sobol_draw(spark: SparkSession, root: str, n: int = 10, set_name: str = "flow-calib") -> DataFrame:
    """An ensemble for the next calibration: ``n`` Sobol points through distributions fitted to the posterior samples.

    Parameters with samples follow a normal distribution with their mean and deviation, cut off at the least and greatest
    sample; the others are spread evenly over their range in the distribution set. Write it with write_csv_indexed().
    """
    samples = read_table(spark, root, "posterior_samples")
    given = {p: F.when(~F.isnan(p), F.col(p)) for p in POSTERIOR_PARAMS}
    fit = samples.agg(*[f(c).alias(f"{k}_{p}") for p, c in given.items() for k, f in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))]).first()
    uniform, _ = param_set(read_table(spark, root, "param_specs"), set_name)
    values = []
    for k, p in enumerate(POSTERIOR_ORDER):
        u = sobol("id", k)
        if p in given:
            mean, sd, least, most = (fit[f"{x}_{p}"] for x in ("mean", "sd", "min", "max"))
            if sd:
                a, b = (NormalDist(mean, sd).cdf(x) for x in (least, most))
                u = F.greatest(F.least(mean + sd * normal_quantile(a + u * (b - a)), F.lit(most)), F.lit(least))
            else:  # one sample, or all alike
                u = F.lit(mean)
        else:
            loc, scale = uniform[p]
            u = loc + scale * u
        values.append(u.cast("double").alias(p))
    return spark.range(n).select(F.col("id").cast("int").alias("id"), *values)


def write_csv_indexed(df: DataFrame, path: str) -> None:
    """Header CSV with the 0-based ``id`` column first, ordered by id.

    The rows are range-partitioned on ``id``, so the part files (each with its header)
    follow each other in id order and a large ensemble is written by several tasks;
    a small one ends up in one part after adaptive coalescing.
    """
    cols = ["id", *[c for c in df.columns if c != "id"]]
    df.select(*cols).orderBy("id").write.mode("overwrite").option("header", True).csv(path)


def posterior_overlap(spark: SparkSession, root: str, set_name: str = "flow-calib") -> list[str]:
    """Parameter names present both in the prior set and in the posterior samples."""
    uniform, _ = param_set(read_table(spark, root, "param_specs"), set_name)
    return duplicate_names(POSTERIOR_PARAMS, list(uniform))


def posterior_prior_overlap(spark: SparkSession, root: str, set_name: str = "flow-calib") -> DataFrame:
    """Per parameter present in both the prior set and the posterior samples: how the
    posterior sits in the prior range.

    These are the names on which the posterior columns replace the prior draws in
    :func:`posterior_bootstrap`. For each, the prior range [loc, loc + scale] beside
    the posterior samples' count, least, greatest and mean value and how many samples
    fall inside the prior range. The samples are stacked to (param, value) and reduced
    by one grouped aggregation (partial aggregation before the shuffle); the prior
    ranges are literals of the plan (a checked, fixed-size dimension table).
    """
    uniform, _ = param_set(read_table(spark, root, "param_specs"), set_name)
    post = read_table(spark, root, "posterior_samples")
    names = [p for p in post.columns if p in uniform]
    if not names:
        return spark.createDataFrame(
            [], "set_name string, param string, prior_lo double, prior_hi double, n_samples bigint, "
            "post_min double, post_max double, post_mean double, n_inside bigint"
        )
    pairs = F.array(
        *[
            F.struct(
                F.lit(p).alias("param"),
                F.col(p).alias("value"),
                F.lit(float(uniform[p][0])).alias("lo"),
                F.lit(float(uniform[p][0]) + float(uniform[p][1])).alias("hi"),
            )
            for p in names
        ]
    )
    long = post.select(F.explode(pairs).alias("s")).select("s.*")
    inside = F.col("value").between(F.col("lo"), F.col("hi"))
    out = long.groupBy("param", "lo", "hi").agg(
        F.count("value").alias("n_samples"),
        F.min("value").alias("post_min"),
        F.max("value").alias("post_max"),
        F.avg("value").alias("post_mean"),
        F.count(F.when(inside, F.lit(1))).alias("n_inside"),
    )
    return out.select(
        F.lit(set_name).alias("set_name"), "param", F.col("lo").alias("prior_lo"), F.col("hi").alias("prior_hi"),
        "n_samples", "post_min", "post_max", "post_mean", "n_inside",
    )


def posterior_bootstrap(spark: SparkSession, root: str, n: int = 10, set_name: str = "flow-calib", seed: int = 0) -> DataFrame:
    """Calibrated parameters bootstrapped from posterior samples beside LHS draws of the rest.

    Posterior columns win over prior columns of the same name (see
    :func:`posterior_overlap` for the names reported).
    """
    post = read_table(spark, root, "posterior_samples").select("sample_id", *POSTERIOR_PARAMS)
    picked = bootstrap_rows(spark, post, n, "sample_id", seed)
    specs = read_table(spark, root, "param_specs")
    uniform, _ = param_set(specs, set_name)
    prior_names = [p for p in POSTERIOR_ORDER if p in uniform and p not in POSTERIOR_PARAMS]
    prior_names += sorted(p for p in uniform if p not in POSTERIOR_ORDER)
    prior = draw_ensemble(spark, specs, set_name, n, seed + 1, skip=POSTERIOR_PARAMS).select("id", *prior_names)
    out = picked.join(prior, "id")
    return out.select("id", "sample_id", *POSTERIOR_PARAMS, *prior_names)


# ----------------------------------------------------------------------- options
def _layers(spark: SparkSession, root: str) -> DataFrame:
    return trim_keys(read_table(spark, root, "option_layers"))


def option_merge(spark: SparkSession, root: str) -> DataFrame:
    """Each run's option layers merged: later layers win, first-seen key order kept."""
    return merge_layers(_layers(spark, root)).select("run_id", "opt_key", "opt_value", "first_pos", "from_layer")


def unknown_option_keys(spark: SparkSession, root: str) -> DataFrame:
    """Option keys used by runs that are not in the master key list."""
    master = read_table(spark, root, "option_keys")
    return unknown_keys(_layers(spark, root), master)


def option_key_order(spark: SparkSession, root: str) -> DataFrame:
    """Each run's distinct option keys in order of first appearance."""
    return key_order(_layers(spark, root))


def option_key_usage(spark: SparkSession, root: str) -> DataFrame:
    """All option keys used by any run, with usage counts and whether each is known."""
    layers = _layers(spark, root)
    per_run = layers.groupBy("opt_key", "run_id").agg(F.count(F.lit(1)).alias("n"))
    usage = per_run.groupBy("opt_key").agg(F.count(F.lit(1)).alias("n_runs"), F.sum("n").alias("n_rows"))
    known = read_table(spark, root, "option_keys").select(F.trim("opt_key").alias("opt_key")).distinct().withColumn("known", F.lit(True))
    out = usage.join(known, "opt_key", "left")
    return out.select("opt_key", "n_runs", "n_rows", F.coalesce("known", F.lit(False)).alias("known")).orderBy("opt_key")


def parameter_options(clean: DataFrame) -> DataFrame:
    """(run_id, opt_key, value, opt_value, map_pos) of each run's parameters."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("map_pos"), F.lit(k).alias("opt_key"), F.col(p).alias("value")) for i, (p, k) in enumerate(PARAM_OPTIONS)]
    )
    df = clean.select("run_id", F.explode(pairs).alias("o"))
    return df.select(
        "run_id",
        F.col("o.opt_key").alias("opt_key"),
        F.col("o.value").alias("value"),
        F.col("o.value").cast("string").alias("opt_value"),
        F.col("o.map_pos").alias("map_pos"),
    )


def columns_to_options(spark: SparkSession, root: str) -> DataFrame:
    """Each run's ensemble parameters as model option keys and values."""
    return parameter_options(ensemble_table_clean(spark, root)).select("run_id", "opt_key", "value", "opt_value")


def run_command_render(spark: SparkSession, root: str) -> DataFrame:
    """Each run's merged option set rendered as one command-line string."""
    return render_options(option_merge(spark, root))


def out_file_name(run_id, domain: str = "icecap", grid: int = 1000, start: int = 1980, end: int = 2016) -> Column:
    """Output file name '<domain>_g<grid>m_id_<run>_<start>_<end>.nc'."""
    return F.concat(F.lit(f"{domain}_g{grid}m_id_"), F.col(run_id), F.lit(f"_{start}_{end}.nc"))


def run_scripts_from(clean: DataFrame, layers: DataFrame, master: DataFrame) -> DataFrame:
    """One rendered run per clean ensemble row, with its output name and unknown keys."""
    layers = layers.withColumn("run_id", normalize_run_id("run_id")).join(clean.select("run_id"), "run_id", "left_semi")
    base = layers.select("run_id", F.col("layer").cast("double").alias("layer"), "pos", "opt_key", "opt_value")
    max_pos = base.groupBy("run_id").agg(F.max("pos").alias("_maxpos"))
    params = parameter_options(clean).join(max_pos, "run_id", "left")
    params = params.select(
        "run_id",
        F.lit(PARAM_LAYER).alias("layer"),
        (F.coalesce("_maxpos", F.lit(-1)) + 1 + F.col("map_pos")).cast("int").alias("pos"),
        "opt_key",
        "opt_value",
    )
    merged = merge_layers(base.unionByName(params))
    known = master.select(F.trim("opt_key").alias("opt_key")).distinct().withColumn("_known", F.lit(True))
    merged = merged.join(known, "opt_key", "left")
    rendered = merged.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("first_pos", F.concat(F.lit("-"), "opt_key", F.lit(" "), "opt_value").alias("item")))).alias("_items"),
        F.count(F.lit(1)).cast("int").alias("n_options"),
        F.array_sort(F.collect_list(F.when(F.col("_known").isNull(), F.col("opt_key")))).alias("unknown"),
    )
    out_file = out_file_name("run_id")
    args = F.concat(F.lit("-o "), out_file, F.lit(" "), F.array_join(F.transform("_items", lambda s: s["item"]), " "))
    return rendered.select("run_id", out_file.alias("out_file"), args.alias("args"), "n_options", "unknown")


def ensemble_run_scripts(spark: SparkSession, root: str) -> DataFrame:
    """One rendered model run per clean ensemble row with output name, options and key check."""
    clean = ensemble_table_clean(spark, root)
    return run_scripts_from(clean, _layers(spark, root), read_table(spark, root, "option_keys"))


ensemble_runs = run_scripts_from


def write_run_scripts(scripts: DataFrame, out_dir: str, command: str = "model") -> None:
    """One shell script per run (a folder per run_id holding its text file)."""
    text = F.concat(F.lit(f"#!/bin/sh\n{command} "), F.col("args"), F.lit("\n"))
    scripts.select("run_id", text.alias("value")).write.mode("overwrite").partitionBy("run_id").text(out_dir)


def preset_option_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the preset options of its physics choices (stress balance .. ocean).

    The climate choice comes from the run's own column; the other kinds use the
    default choices. Presets are a small literal dimension table, broadcast.
    """
    runs = read_table(spark, root, "ensemble_runs").select(
        normalize_run_id("id").alias("run_id"), F.lower(F.trim("climate")).alias("climate")
    ).distinct()
    presets = spark.createDataFrame(preset_rows(), "kind string, choice string, layer int, pos int, opt_key string, opt_value string")
    choices = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("choice")) for k, v in DEFAULT_CHOICES.items()],
        F.struct(F.lit("climate").alias("kind"), F.col("climate").alias("choice")),
    )
    per_run = runs.select("run_id", F.explode(choices).alias("c")).select("run_id", "c.kind", "c.choice")
    return per_run.join(F.broadcast(presets), ["kind", "choice"]).select(
        "run_id", "kind", "choice", "layer", "pos", "opt_key", "opt_value"
    )


def unknown_preset_choices(spark: SparkSession, root: str) -> DataFrame:
    """Run choices that name no preset."""
    runs = read_table(spark, root, "ensemble_runs").select(normalize_run_id("id").alias("run_id"), F.lower(F.trim("climate")).alias("choice"))
    presets = spark.createDataFrame(preset_rows(), "kind string, choice string, layer int, pos int, opt_key string, opt_value string")
    known = presets.where(F.col("kind") == "climate").select("choice").distinct()
    out = runs.join(F.broadcast(known), "choice", "left_anti").select("run_id", F.lit("climate").alias("kind"), "choice")
    return out.distinct()
