"""Calendar statistics and time axes on cell tables.

Cell tables carry ``day`` (DATE) and integer cell keys. Period statistics group by
(run, period, cell); callers that pre-partition the table by (run, year, cell) get all
of them without a further shuffle because every grouping below includes those keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col
from nunatak.functions.timefn import (
    DAYS_BEFORE_MONTH_365, days_since, decode_365_day, encode_365_day, first_of_year, from_days_since, to_date_lit, utc_day,
)

_AGG = {"sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max}


def period_start(day, step: str) -> Column:
    """First day of the day, month or year holding ``day``."""
    d = F.col(day) if isinstance(day, str) else day
    if step in ("daily", "day"):
        return d
    if step in ("monthly", "month"):
        return F.trunc(d, "month")
    if step in ("yearly", "year"):
        return F.trunc(d, "year")
    raise ValueError(f"unknown step {step!r}")


def period_stats(
    cells: DataFrame,
    step: str,
    how: Mapping[str, str],
    keys: Sequence[str] = ("run_id", "iy", "ix"),
    day: str = "day",
    count_as: str | None = "n_days",
    period_as: str | None = None,
) -> DataFrame:
    """Per period and cell, a different statistic per variable in one pass.

    ``how`` maps variable -> 'sum' | 'mean' | 'min' | 'max'. The period label is the first
    day of the period. ``year`` is kept in the grouping (it is implied by the period)
    so that a table partitioned by (run, year, cell) needs no new shuffle.
    """
    label = period_as or {"monthly": "month", "month": "month", "yearly": "year", "year": "year"}.get(step, "period")
    per = period_start(day, step)
    df = cells
    if "year" not in df.columns:
        df = df.withColumn("year", F.year(F.col(day)))
    group = [*keys, "year"]
    if label != "year":
        df = df.withColumn(label, per)
        group.append(label)
    aggs = [_AGG[fn](F.col(v)).alias(v) for v, fn in how.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*group).agg(*aggs)
    if label != "year":
        out = out.drop("year")
    ordered = [*keys[:1], label, *keys[1:]]
    return out.select(*ordered, *how.keys(), *([count_as] if count_as else []))


def time_mean(df: DataFrame, values: Sequence[str], keys: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Mean over the whole time axis per cell (each input row weighs the same)."""
    aggs = [F.avg(v).alias(v) for v in values]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def month_climatology(
    monthly: DataFrame, values: Sequence[str], keys: Sequence[str] = ("run_id", "iy", "ix"), month: str = "month"
) -> DataFrame:
    """Multi-year mean per calendar month and cell; ``n_months`` months averaged."""
    df = monthly.withColumn("month_of_year", F.month(month))
    out = df.groupBy(keys[0], "month_of_year", *keys[1:]).agg(
        *[F.avg(v).alias(v) for v in values], F.count(F.lit(1)).alias("n_months")
    )
    return out.select(keys[0], "month_of_year", *keys[1:], *values, "n_months")


def month_anomaly(
    monthly: DataFrame, values: Sequence[str], keys: Sequence[str] = ("run_id", "iy", "ix"), month: str = "month"
) -> DataFrame:
    """Each monthly value minus the multi-year mean of its calendar month (per key).

    The mean is a window over (key, calendar month): one group holds one cell's values
    of one calendar month, at most one per year, so no group grows with the number of
    cells or runs. ``n_months`` is the number of months in that mean.
    """
    w = Window.partitionBy(keys[0], F.month(month), *keys[1:])
    return monthly.select(
        keys[0],
        month,
        *keys[1:],
        *[(F.col(v) - F.avg(v).over(w)).alias(f"{v}_anomaly") for v in values],
        F.count(F.lit(1)).over(w).alias("n_months"),
    )


def reduce_dim(df: DataFrame, keep: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Average away every key not in ``keep`` (a degenerate dimension) and drop it."""
    return df.groupBy(*keep).agg(*[F.avg(v).alias(v) for v in values])


def tile_climatology(clim: DataFrame, start: str, end: str, values: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Repeat 12 monthly means over every month in [start, end).

    The month list is built from the two parameters (its size is known before the job
    runs), so it is broadcast to the climatology rows.
    """
    spark = clim.sparkSession
    months = spark.range(1).select(
        F.explode(F.sequence(to_date_lit(start), F.date_sub(to_date_lit(end), 1), F.expr("interval 1 month"))).alias("month")
    ).where(F.col("month") < to_date_lit(end))
    months = months.withColumn("month_of_year", F.month("month"))
    out = clim.join(F.broadcast(months), "month_of_year")
    return out.select(keys[0], "month", *keys[1:], *values)


def record_index(df: DataFrame, partition: Sequence[str], order: str, name: str = "record_index") -> DataFrame:
    """0-based rank of each distinct ``order`` value within ``partition``.

    Callers pass one row per (partition, order) value — distinct days or record times
    of a run — so each window group is bounded by the length of the time axis, not by
    the number of cells.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def add_time_bounds(days: DataFrame, partition: Sequence[str], day: str = "day", step: str = "daily") -> DataFrame:
    """Bounds [d_t, d_t+1] on a regular axis from 1 January of the first record's year.

    The t-th record (in date order) gets the t-th step of the regular axis, whatever
    its own date is.
    """
    w = Window.partitionBy(*partition)
    df = record_index(days, partition, day)
    start = first_of_year(F.year(F.min(day).over(w)))
    t = F.col("record_index")
    if step == "daily":
        lo, hi = F.date_add(start, t), F.date_add(start, t + 1)
    elif step == "monthly":
        lo, hi = F.add_months(start, t), F.add_months(start, t + 1)
    elif step == "yearly":
        lo, hi = F.add_months(start, t * 12), F.add_months(start, (t + 1) * 12)
    else:
        raise ValueError(step)
    return df.withColumn("time_lo", lo).withColumn("time_hi", hi)


def shift_days(day, n: int) -> Column:
    """Shift a date by ``n`` days (negative = back)."""
    d = F.col(day) if isinstance(day, str) else day
    return F.date_add(d, n)


def step_dates(start: str, end: str, step: str | None = None) -> DataFrame | Column:
    """Dates start, start+step, ... up to end included; step defaults to one year.

    ``step`` is a Spark interval text such as '1 year', '3 months' or '10 days'.
    """
    interval = F.expr(f"interval {step or '1 year'}")
    return F.sequence(to_date_lit(start), to_date_lit(end), interval)


def month_sum(cells: DataFrame, values: Sequence[str], keys: Sequence[str], day: str = "day") -> DataFrame:
    return period_stats(cells, "monthly", {v: "sum" for v in values}, keys, day)


def month_mean(cells: DataFrame, values: Sequence[str], keys: Sequence[str], day: str = "day") -> DataFrame:
    return period_stats(cells, "monthly", {v: "mean" for v in values}, keys, day)


def year_sum(cells: DataFrame, values: Sequence[str], keys: Sequence[str], day: str = "day") -> DataFrame:
    return period_stats(cells, "yearly", {v: "sum" for v in values}, keys, day)


def year_mean(cells: DataFrame, values: Sequence[str], keys: Sequence[str], day: str = "day") -> DataFrame:
    return period_stats(cells, "yearly", {v: "mean" for v in values}, keys, day)


def series_over_domain(cells: DataFrame, step: str, value: str, cell_area: float, keys: Sequence[str] = ("run_id",), day: str = "day") -> DataFrame:
    """Scalar series per step: domain mean and area-integrated total of ``value``."""
    per = period_start(day, step)
    return cells.groupBy(*keys, per.alias("period")).agg(
        F.avg(value).alias("mean"), (F.sum(value) * F.lit(cell_area)).alias("total"), F.count(F.lit(1)).alias("n")
    )


def regular_axis(records: DataFrame, partition: Sequence[str], time: str, start=None) -> DataFrame:
    """Record times replaced by start + t days in record order (start: first record's day in UTC)."""
    df = record_index(records, partition, time)
    earliest = F.min(time).over(Window.partitionBy(*partition))
    day = utc_day(earliest) if dict(records.dtypes)[time].startswith("timestamp") else earliest
    return df.withColumn("new_day", F.date_add(day if start is None else to_date_lit(start), F.col("record_index")))


def shift_time(df: DataFrame, col: str, days: int) -> DataFrame:
    """All times shifted by ``days`` (negative = back)."""
    c = F.col(col)
    return df.withColumn(col, c + F.make_interval(days=F.lit(days)) if dict(df.dtypes)[col].startswith("timestamp") else F.date_add(c, days))


def _day_of_365(ref: str) -> tuple[int, int]:
    """Year of ``ref`` (year-month-day) and its day in a year of 365 days, from 0."""
    year, month, day = map(int, ref.split("-"))
    return year, DAYS_BEFORE_MONTH_365[month - 1] + day - 1


def encode_time(day, ref: str, calendar: str = "standard") -> Column:
    """Day number since ``ref`` in the given calendar ('standard' or '365_day')."""
    if calendar == "365_day":
        year, first = _day_of_365(ref)
        return encode_365_day(day, year) - F.lit(first)
    return days_since(day, ref)


def decode_time(n, ref: str, calendar: str = "standard") -> Column:
    """Date of day number ``n`` since ``ref``; the inverse of :func:`encode_time`."""
    if calendar == "365_day":
        year, first = _day_of_365(ref)
        return decode_365_day(as_col(n) + F.lit(first), year)
    return from_days_since(n, ref)


period_stats_mixed = period_stats
regular_time_axis = regular_axis
