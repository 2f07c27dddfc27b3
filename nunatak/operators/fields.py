"""Projections, conditional expressions and filters on cell tables.

All functions take and return DataFrames; key columns (``time``/``day``, ``iy``,
``ix`` and run keys) are never touched by value operators.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nunatak.functions.timefn import to_date_lit

KEY_COLUMNS = {"run_id", "time", "day", "month", "year", "iy", "ix", "res", "by", "bx"}

# Output variable lists of the model runs (spatial time series).
OUTPUT_VARIABLES = {
    "basic": [
        "dHdt", "climatic_mass_balance", "ice_mass", "ice_surface_temp", "mask", "mass_fluxes", "sftgif",
        "thk", "topg", "usurf", "velbase_mag", "velsurf_mag", "tillwat",
    ],
    "pdd": [
        "bwat", "dHdt", "climatic_mass_balance", "diffusivity", "ice_mass", "ice_surface_temp", "mask",
        "mass_fluxes", "sftgif", "surface_accumulation_flux", "surface_accumulation_rate", "surface_melt_flux",
        "surface_melt_rate", "surface_runoff_flux", "surface_runoff_rate", "thk", "topg", "usurf",
        "velbase_mag", "velsurf_mag",
    ],
}

# Named unit conversions: factor applied by multiplication.
UNIT_FACTORS = {"m_ice_to_kg_m2": 910.0, "kg_m2_to_m_ice": 1 / 910.0, "km_to_m": 1000.0}


def value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY_COLUMNS]


def select_vars(df: DataFrame, names: Sequence[str], keys: Sequence[str] = ("iy", "ix")) -> DataFrame:
    """Keep the key columns present and the named variables."""
    return df.select(*[k for k in df.columns if k in KEY_COLUMNS or k in keys], *names)


def drop_vars(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop variables; absent names are ignored."""
    return df.drop(*names)


def rename_vars(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def derive(df: DataFrame, name: str, expr: Column | str) -> DataFrame:
    """New variable from an expression (Column or SQL text such as 'usurf - topg')."""
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def scale_vars(df: DataFrame, multiply: float = 1.0, divide: float = 1.0, names: Sequence[str] | None = None) -> DataFrame:
    """Multiply then divide all data variables (or ``names``) by constants."""
    cols = names or value_columns(df)
    return df.withColumns({c: F.col(c) * F.lit(multiply) / F.lit(divide) for c in cols})


def convert_units(df: DataFrame, name: str, conversion: str) -> DataFrame:
    """Named unit conversion of one variable; the unit is kept in column metadata."""
    out = df.withColumn(name, F.col(name) * F.lit(UNIT_FACTORS[conversion]))
    return out.withMetadata(name, {"units_conversion": conversion})


def magnitude(a, b) -> Column:
    """Combined magnitude sqrt(a^2 + b^2) of two components."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    return F.sqrt(x * x + y * y)


def where_set(df: DataFrame, cond: Column | str, assignments: Mapping[str, object]) -> DataFrame:
    """Overwrite several variables where ``cond`` holds, all read before the statement."""
    c = F.expr(cond) if isinstance(cond, str) else cond
    new = {k: F.when(c, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(k)) for k, v in assignments.items()}
    return df.withColumns(new)


def fill_missing_const(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Missing (null) becomes a constant, per variable."""
    return df.fillna(dict(values))


def undeclare_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Missing values become data with the given value (nulls first model)."""
    return df.withColumns({k: F.coalesce(F.col(k), F.lit(v)) for k, v in values.items()})


def thickness_and_masks(df: DataFrame, usurf: str = "usurf", topg: str = "topg", max_thk: float | None = None) -> DataFrame:
    """Thickness clipped at 0, 0 where the surface is <= 0, extent mask and constant mask. Without a bed it is null.

    With ``max_thk`` both thickness and surface become 0 where the thickness exceeds
    it. Conditions read the values before the statement.
    """
    thk = F.col(usurf) - F.col(topg)
    thk = F.when(F.col(topg).isNotNull(), F.when((thk < 0) | (F.col(usurf) <= 0), F.lit(0.0)).otherwise(thk))
    out = df.withColumn("thk", thk)
    if max_thk is not None:
        out = where_set(out, F.col("thk") > max_thk, {"thk": 0.0, usurf: 0.0})
    out = out.withColumn("ice_extent", F.when(F.col("thk") > 0, F.lit(1.0)).otherwise(F.col("thk")))
    return out.withColumn("ftt_mask", constant_var(1))


def constant_var(value, like: str | None = None) -> Column:
    """Constant field; with ``like`` null wherever that variable is null."""
    if like is None:
        return F.lit(value).cast("int") if isinstance(value, int) else F.lit(value)
    return F.col(like) * F.lit(0) + F.lit(value)


def cast_vars(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    return df.withColumns({k: F.col(k).cast(t) for k, t in types.items()})


def select_output_vars(df: DataFrame, name_or_list, keys: Sequence[str] = ("iy", "ix")) -> DataFrame:
    """Project a named variable list ('basic', 'pdd'), a list, or a comma string.

    A named list stands for those of its variables that the table has. Variables asked
    for one by one must exist.
    """
    if isinstance(name_or_list, str) and name_or_list in OUTPUT_VARIABLES:
        names = [n for n in OUTPUT_VARIABLES[name_or_list] if n in df.columns]
    elif isinstance(name_or_list, str):
        names = [s.strip() for s in name_or_list.split(",") if s.strip()]
    else:
        names = list(name_or_list)
    if absent := [n for n in names if n not in df.columns]:
        raise ValueError(f"no such variables: {', '.join(absent)}")
    return select_vars(df, names, keys)


def output_var_list(name: str) -> Column:
    """Comma-joined output variable list, as passed to the model."""
    return F.array_join(F.array(*[F.lit(v) for v in OUTPUT_VARIABLES[name]]), ",")


# -------------------------------------------------------------------------- filters
def select_dates(df: DataFrame, start: str, end: str, col: str = "day") -> DataFrame:
    """start <= date <= end, both ends included."""
    return df.where(F.col(col).between(to_date_lit(start), to_date_lit(end)))


def clip_bbox(df: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float, x: str = "x", y: str = "y") -> DataFrame:
    """Cells whose centre lies in the rectangle (edges included)."""
    return df.where(F.col(x).between(xmin, xmax) & F.col(y).between(ymin, ymax))


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(F.col(col) == F.lit(value))


def filter_accepted(df: DataFrame, col: str, accepted: Sequence) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows) by membership of ``col`` in ``accepted``."""
    ok = F.col(col).isin(*accepted)
    return df.where(ok), df.where(~ok | F.col(col).isNull())


def select_times(df: DataFrame, times: Sequence[str], col: str = "day") -> DataFrame:
    """Records at the listed snapshot dates (a small literal list)."""
    return df.where(F.col(col).isin(*[to_date_lit(t) for t in times]))


def select_time_steps(df: DataFrame, start: str, end: str, step: str | None = None, col: str = "day") -> DataFrame:
    """Records on start, start+step, ... <= end; step defaults to one year."""
    spark = df.sparkSession
    interval = F.expr(f"interval {step or '1 year'}")
    snaps = spark.range(1).select(F.explode(F.sequence(to_date_lit(start), to_date_lit(end), interval)).alias(col))
    return df.join(F.broadcast(snaps), col, "left_semi")


def clip_polygon(df: DataFrame, inside: DataFrame, fill: dict[str, float]) -> DataFrame:
    """Values kept in cells listed in ``inside`` (iy, ix), others set to ``fill``."""
    flag = inside.select("iy", "ix").distinct().withColumn("_in", F.lit(True))
    j = df.join(flag, ["iy", "ix"], "left")
    return j.withColumns({k: F.when(F.col("_in").isNotNull(), F.col(k)).otherwise(F.lit(v)) for k, v in fill.items()}).drop("_in")
