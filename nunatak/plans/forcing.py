"""Daily climate forcing: ingest, clean, period statistics, time axes and reports.

Input is ``daily_fields``: one row per delivered record of a model run, with repeated
rows and later re-deliveries of the same (run, time, cell). Every statistic starts
from the *clean daily cells*: per (run, UTC day, cell) the latest delivery, with the
missing temperature set to 273.15 K and missing mass flux to 0.

Partitioning: the de-duplication is a grouped ``max`` with map-side partial
aggregation, so repeated copies of a row (however many) collapse inside each map task
before the shuffle, and the shuffle carries at most one row per key and task. Period
statistics then aggregate the de-duplicated cells, again partially on the map side
(a month collapses about 30 rows into one before its shuffle). No step hash-partitions
raw rows on a coarse key, so neither a hot cell (the control run has one cell with a
large share of all rows) nor a burst of copies lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.functions.missing import is_fill, is_nan, valid
from nunatak.functions.timefn import (
    days_since,
    decode_365_day,
    encode_365_day,
    to_date_lit,
    utc_day,
    utc_midnight,
)
from nunatak.operators.dedup import latest_by_key
from nunatak.operators.timeaxis import (
    add_time_bounds,
    month_anomaly,
    month_climatology,
    period_stats,
    record_index,
    step_dates,
    tile_climatology,
    time_mean,
)
from nunatak.sources.descriptors import load_grids
from nunatak.sources.tables import read_table

CELL_KEYS = ["run_id", "iy", "ix"]
TAS_FILL_AT = 1e19
DEFAULT_TAS = 273.15
DEFAULT_GLD = 0.0
FORCING_GRID = "wrf_2500"
FORCING_NY, FORCING_NX = 240, 300
CELL_AREA_M2 = 2500.0 * 2500.0
VALUES = ["climatic_mass_balance", "ice_surface_temp"]
STATS = {"climatic_mass_balance": "sum", "ice_surface_temp": "mean"}


# --------------------------------------------------------------------------- cleaning
def on_grid(df: DataFrame, ny: int = FORCING_NY, nx: int = FORCING_NX) -> Column:
    """Cell indices inside the forcing grid."""
    return F.col("iy").between(0, ny - 1) & F.col("ix").between(0, nx - 1)


def off_grid_rows(raw: DataFrame, ny: int = FORCING_NY, nx: int = FORCING_NX) -> DataFrame:
    """Delivered rows whose cell indices lie outside the forcing grid (the quarantine)."""
    return raw.where(~on_grid(raw, ny, nx))


def clean_daily_cells(raw: DataFrame, ny: int = FORCING_NY, nx: int = FORCING_NX) -> DataFrame:
    """One clean row per (run_id, day, iy, ix): latest ingest wins, gaps filled.

    Ties on ``ingest_ts`` go to the greatest ``src_file``; exact repeats collapse.
    ``tas`` null, NaN or >= 1e19 becomes 273.15; ``gld`` null or NaN becomes 0.
    Rows off the grid are left out (see :func:`off_grid_rows`).
    """
    df = raw.where(on_grid(raw, ny, nx)).withColumn("day", utc_day("time"))
    df = df.withColumn("year", F.year("day"))
    latest = latest_by_key(df, ["run_id", "year", "iy", "ix", "day"], ["ingest_ts", "src_file"], ["tas", "gld"])
    return latest.select(
        "run_id",
        "day",
        "year",
        "iy",
        "ix",
        F.coalesce(valid("tas", TAS_FILL_AT), F.lit(DEFAULT_TAS)).alias("ice_surface_temp"),
        F.coalesce(valid("gld"), F.lit(DEFAULT_GLD)).alias("climatic_mass_balance"),
    )


def forcing_offgrid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delivered daily rows whose cell lies outside the forcing grid (the ingest quarantine)."""
    return off_grid_rows(read_table(spark, root, "daily_fields"))


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_daily_cells(read_table(spark, root, "daily_fields"))


def daily_forcing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily cell table: one row per run, day and cell, ready to write by year."""
    return _clean(spark, root).select(
        "run_id", "day", "year", "iy", "ix", "ice_surface_temp", "climatic_mass_balance"
    )


# ------------------------------------------------------------------ period statistics
def monthly_stats(clean: DataFrame) -> DataFrame:
    return period_stats(clean, "monthly", STATS, keys=CELL_KEYS)


def yearly_stats(clean: DataFrame) -> DataFrame:
    return period_stats(clean, "yearly", STATS, keys=CELL_KEYS)


def monthly_forcing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sum of mass flux and mean temperature per run and cell."""
    return monthly_stats(_clean(spark, root))


def yearly_forcing_stats(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sum of mass flux and mean temperature per run and cell."""
    return yearly_stats(_clean(spark, root))


def forcing_time_mean(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period mean per run and cell over the yearly values (each year weighs one)."""
    yearly = yearly_forcing_stats(spark, root)
    out = time_mean(yearly, VALUES, CELL_KEYS, count_as="n_years")
    return out.select(*CELL_KEYS, *VALUES, "n_years")


def monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean over years of each calendar month per run and cell."""
    return month_climatology(monthly_forcing_stats(spark, root), VALUES, CELL_KEYS)


def forcing_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forcing minus the run's multi-year mean of the same calendar month, per cell.

    Starts from the monthly statistics (clean daily cells, monthly sum of mass flux and
    mean temperature); the anomaly of a month is its value minus the mean over all
    years of that calendar month for the same run and cell. Shows where and when a run
    departs from its own seasonal cycle.
    """
    return month_anomaly(monthly_forcing_stats(spark, root), VALUES, CELL_KEYS)


def climatology_tiling(spark: SparkSession, root: str, start: str = "2008-01-01", end: str = "2108-01-01") -> DataFrame:
    """Prognostic forcing: the twelve monthly climatology values repeated over [start, end)."""
    clim = monthly_climatology(spark, root)
    return tile_climatology(clim, start, end, VALUES, CELL_KEYS)


def domain_series(spark: SparkSession, root: str) -> DataFrame:
    """Per run, domain mean temperature and total mass (Gt) at daily, monthly, yearly steps.

    The cell-days are reduced once to a daily table of sums and counts (partial
    aggregation before the shuffle); months and years are rolled up from it exactly,
    because sums and counts combine.
    """
    clean = _clean(spark, root)
    daily = clean.groupBy("run_id", "day").agg(
        F.sum("ice_surface_temp").alias("tas_sum"),
        F.sum("climatic_mass_balance").alias("gld_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    rolled = daily.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.lit("daily").alias("step"), F.col("day").alias("period")),
                F.struct(F.lit("monthly").alias("step"), F.trunc("day", "month").alias("period")),
                F.struct(F.lit("yearly").alias("step"), F.trunc("day", "year").alias("period")),
            )
        ).alias("p"),
        "tas_sum",
        "gld_sum",
        "n",
    )
    out = rolled.groupBy("run_id", F.col("p.step").alias("step"), F.col("p.period").alias("period")).agg(
        (F.sum("tas_sum") / F.sum("n")).alias("mean_temp"),
        (F.sum("gld_sum") * F.lit(CELL_AREA_M2) / F.lit(1e12)).alias("mass_gt"),
        F.sum("n").alias("n_cell_days"),
    )
    return out


# ------------------------------------------------------------------------- selections
def select_dates(clean: DataFrame, start: str, end: str, day: str = "day") -> DataFrame:
    """Rows with start <= day <= end (both ends included)."""
    return clean.where(F.col(day).between(to_date_lit(start), to_date_lit(end)))


def _raw_between(raw: DataFrame, start: str, end: str, shift_days: int = 0) -> DataFrame:
    """Raw rows whose UTC day (after shifting) can fall in [start, end]; pushed to Parquet."""
    import datetime as dt

    lo = dt.date.fromisoformat(start) - dt.timedelta(days=shift_days)
    hi = dt.date.fromisoformat(end) + dt.timedelta(days=1 - shift_days)
    return raw.where((F.col("time") >= utc_midnight(lo)) & (F.col("time") < utc_midnight(hi)))


def forcing_date_select(spark: SparkSession, root: str, start: str = "1997-01-01", end: str = "2015-01-01") -> DataFrame:
    """Clean daily cells with start <= day <= end."""
    raw = _raw_between(read_table(spark, root, "daily_fields"), start, end)
    clean = select_dates(clean_daily_cells(raw), start, end)
    return clean.select("run_id", "day", "iy", "ix", "ice_surface_temp", "climatic_mass_balance")


def forcing_snapshot_days(
    spark: SparkSession, root: str, start: str = "1980-01-01", end: str = "2016-12-31", step: str | None = None
) -> DataFrame:
    """Clean daily cells only on the snapshot dates start, start+step, ... <= end.

    The snapshot list is generated from the parameters (its length is known before the
    job runs) and broadcast; the semi join runs before de-duplication, which is exact
    because the day is part of the de-duplication key. The scan reads start to end only.
    """
    snaps = spark.range(1).select(F.explode(step_dates(start, end, step)).alias("day"))
    raw = _raw_between(read_table(spark, root, "daily_fields"), start, end).withColumn("_day", utc_day("time"))
    raw = raw.join(F.broadcast(snaps.withColumnRenamed("day", "_day")), "_day", "left_semi").drop("_day")
    clean = clean_daily_cells(raw)
    return clean.select("run_id", "day", "iy", "ix", "ice_surface_temp", "climatic_mass_balance")


def temperature_forcing_yearly(
    spark: SparkSession, root: str, start: str = "1997-01-01", end: str = "2015-01-01", shift: int = -1
) -> DataFrame:
    """Yearly mean valid temperature after shifting record times by ``shift`` days.

    De-duplication is per (run, record time, cell); missing temperatures are skipped,
    not filled. The window filter is pushed to the Parquet scan.
    """
    raw = _raw_between(read_table(spark, root, "daily_fields"), start, end, shift_days=shift)
    df = raw.withColumn("sday", F.date_add(utc_day("time"), shift))
    df = df.where(F.col("sday").between(to_date_lit(start), to_date_lit(end)))
    df = df.withColumn("year", F.year("sday"))
    latest = latest_by_key(df, ["run_id", "year", "iy", "ix", "time"], ["ingest_ts", "src_file"], ["tas"])
    v = valid("tas", TAS_FILL_AT)
    out = latest.groupBy("run_id", "year", "iy", "ix").agg(F.avg(v).alias("tas_mean"), F.count(v).alias("n_valid"))
    return out


# ------------------------------------------------------------------------- time axes
def forcing_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Daily bounds on a regular axis from 1 January of each run's first year, in record order."""
    raw = read_table(spark, root, "daily_fields")
    days = raw.select("run_id", utc_day("time").alias("day")).distinct()
    out = add_time_bounds(days, ["run_id"], "day", "daily")
    return out.select("run_id", "day", "record_index", "time_lo", "time_hi")


def regular_time_axis(spark: SparkSession, root: str, ref: str = "1980-01-01") -> DataFrame:
    """Each run's record times replaced by a daily axis from its first record."""
    raw = read_table(spark, root, "daily_fields")
    times = raw.select("run_id", "time").distinct()
    df = record_index(times, ["run_id"], "time")
    first = F.min("time").over(Window.partitionBy("run_id"))
    df = df.withColumn("new_day", F.date_add(utc_day(first), F.col("record_index")))
    return df.select("run_id", "time", "record_index", "new_day", days_since("new_day", ref).alias("days_since"))


def calendar_365_day(spark: SparkSession, root: str, ref_year: int = 1980) -> DataFrame:
    """Record days encoded in the 365-day model calendar and decoded back."""
    days = read_table(spark, root, "daily_fields").select(utc_day("time").alias("day")).distinct()
    n = encode_365_day("day", ref_year)
    return days.select(
        "day",
        n.alias("days_365"),
        days_since("day", f"{ref_year}-01-01").alias("days_gregorian"),
        decode_365_day(n, ref_year).alias("decoded"),
    )


# --------------------------------------------------------------------------- reports
def forcing_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and year, delivered rows and missing values by encoding (before filling)."""
    raw = read_table(spark, root, "daily_fields")
    df = raw.withColumn("year", F.year(utc_day("time")))

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    return df.groupBy("run_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("tas").isNull()).alias("tas_null"),
        n(is_fill("tas", TAS_FILL_AT)).alias("tas_fill"),
        n(is_nan("tas")).alias("tas_nan"),
        n(F.col("gld").isNull()).alias("gld_null"),
        n(is_nan("gld")).alias("gld_nan"),
    )


def forcing_run_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run: first and last day, cells, cell-days, rows, exact repeats, re-deliveries.

    Distinct counts are computed by stacked aggregations (rows -> distinct rows ->
    deliveries per cell-day -> cell-days -> cells -> run) instead of several
    ``count(distinct)`` expansions; every level aggregates partially before its shuffle,
    and each level is smaller than the one before.
    """
    raw = read_table(spark, root, "daily_fields")
    df = raw.withColumn("day", utc_day("time")).withColumn("year", F.year("day"))
    all_cols = ["run_id", "year", "iy", "ix", "day", "time", "tas", "gld", "src_file", "ingest_ts"]
    rows = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("n"))
    per_ingest = rows.groupBy("run_id", "year", "iy", "ix", "day", "ingest_ts").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    per_cell_day = per_ingest.groupBy("run_id", "year", "iy", "ix", "day").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_distinct").alias("n_distinct"), F.count(F.lit(1)).alias("n_ingest")
    )
    per_cell = per_cell_day.groupBy("run_id", "iy", "ix").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_cell_days"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct"),
        F.count(F.when(F.col("n_ingest") > 1, F.lit(1))).alias("n_redelivered"),
    )
    out = per_cell.groupBy("run_id").agg(
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.count(F.lit(1)).alias("n_cells"),
        F.sum("n_cell_days").alias("n_cell_days"),
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_exact_repeats"),
        F.sum("n_redelivered").alias("n_redelivered"),
    )
    return out


def forcing_cells_on_grid(spark: SparkSession, root: str) -> DataFrame:
    """Cells used by the daily records with projected and geographic centres and a grid check."""
    grid = load_grids(read_table(spark, root, "grid_lines"))[FORCING_GRID]
    raw = read_table(spark, root, "daily_fields")
    runs = raw.select("iy", "ix", "run_id").distinct()
    cells = runs.groupBy("iy", "ix").agg(F.count(F.lit(1)).alias("n_runs"))
    x = F.lit(grid.x0) + F.col("ix") * F.lit(grid.dx)
    y = F.lit(grid.y0) + F.col("iy") * F.lit(grid.dy)
    lon, lat = grid.projection().inverse(x, y)
    return cells.select(
        "iy",
        "ix",
        (F.col("iy").between(0, grid.ny - 1) & F.col("ix").between(0, grid.nx - 1)).alias("on_grid"),
        x.alias("x"),
        y.alias("y"),
        lon.alias("lon"),
        lat.alias("lat"),
        "n_runs",
    )


def write_period_tables(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the monthly and yearly forcing tables (clean cells computed once, cached)."""
    clean = _clean(spark, root).persist()
    try:
        base = out_dir.rstrip("/")
        monthly_stats(clean).withColumn("year", F.year("month")).write.mode("overwrite").partitionBy("year").parquet(f"{base}/monthly")
        yearly_stats(clean).write.mode("overwrite").partitionBy("year").parquet(f"{base}/yearly")
    finally:
        clean.unpersist()
