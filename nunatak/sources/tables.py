"""Input tables with explicit schemas.

Each raw table is read from Parquet and checked against the schema below before any
work starts, so that a delivery with a renamed or retyped column fails at the scan
instead of producing wrong numbers downstream. Only the listed columns are selected,
which lets Catalyst prune every other column at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from nunatak.session import table_path

_D = T.DoubleType()
_F = T.FloatType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLUX_YEARS = list(range(1995, 2016))

SCHEMAS: dict[str, T.StructType] = {
    "daily_fields": _schema(
        ("run_id", _L), ("time", _TS), ("iy", _I), ("ix", _I), ("tas", _D), ("gld", _D),
        ("src_file", _S), ("ingest_ts", _TS),
    ),
    "dem_cells": _schema(("iy", _I), ("ix", _I), ("band", _S), ("elev", _F)),
    "velocity_cells": _schema(
        ("iy", _I), ("ix", _I), ("vx", _D), ("vy", _D), ("vz", _D), ("v_mag", _D),
        ("sx", _D), ("sy", _D), ("n_obs", _I),
    ),
    "seasonal_balance": _schema(("year_code", _S), ("season", _S), ("iy", _I), ("ix", _I), ("b", _F)),
    "glacier_outlines": _schema(
        ("poly_id", _L), ("ring_id", _I), ("seq", _I), ("lon", _D), ("lat", _D), ("name", _S),
    ),
    "glacier_inventory": _schema(("poly_id", _L), ("area_km2", _D), ("image_year", _I)),
    "regional_fields": _schema(
        ("run_id", _L), ("year", _I), ("month", _I), ("iy", _I), ("ix", _I), ("smb", _D), ("tas", _D), ("pr", _D), ("mask", _I)
    ),
    "option_presets": _schema(("kind", _S), ("choice", _S), ("pos", _I), ("opt_key", _S), ("opt_value", _S)),
    "run_choices": _schema(("run_id", _S), ("kind", _S), ("choice", _S)),
    "grid_lines": _schema(("grid_id", _S), ("line_no", _I), ("line", _S)),
    "flux_sheets": _schema(
        ("sheet", _S), ("basin_id", _L), ("line", _I), ("sector", _D),
        *[(f"{p}{y}", _D) for y in FLUX_YEARS for p in ("y", "s")],
    ),
    "ensemble_runs": _schema(
        ("id", _S), ("climate", _S), ("climate_file", _S), ("a_glen", _D), ("sia_n", _D),
        ("pseudo_plastic_q", _D), ("z_min", _D), ("z_max", _D), ("phi_min", _D), ("phi_max", _D),
        ("till_effective_fraction_overburden", _D), ("pseudo_plastic_uthreshold", _D),
    ),
    "posterior_samples": _schema(
        ("sample_id", _L), ("a_glen", _D), ("sia_n", _D), ("pseudo_plastic_q", _D), ("z_min", _D),
        ("z_max", _D), ("model", _S), ("chain", _I),
    ),
    "option_layers": _schema(("run_id", _S), ("layer", _I), ("pos", _I), ("opt_key", _S), ("opt_value", _S)),
    "option_keys": _schema(("opt_key", _S)),
    "param_specs": _schema(
        ("set_name", _S), ("param", _S), ("kind", _S), ("loc", _D), ("scale", _D), ("default_value", _S),
    ),
}


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def validate_schema(df: DataFrame, expected: T.StructType, name: str = "table") -> DataFrame:
    """Check that ``df`` holds every expected column with its type; select them in order.

    Extra columns are dropped. Integer columns of a narrower width are accepted and
    widened, so that an ``INT`` key written by another tool still joins with ``BIGINT``.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in expected.fields:
        got = actual.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        if got != field.dataType:
            widen = isinstance(field.dataType, T.LongType) and isinstance(got, (T.IntegerType, T.ShortType))
            widen = widen or (isinstance(field.dataType, T.DoubleType) and isinstance(got, T.FloatType))
            if not widen:
                problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
                continue
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(df[field.name])
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` of the folder ``root`` and check its schema."""
    df = spark.read.parquet(table_path(root, name))
    return validate_schema(df, SCHEMAS[name], name)
