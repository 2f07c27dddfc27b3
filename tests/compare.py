"""Compare a Spark job's result with a DuckDB statement of it over the same tables.

Used by the tests: both results are brought to pandas, values are normalised (floats
rounded to a number of significant digits, dates and timestamps to ISO text, lists to
tuples) and compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = [
    "daily_fields", "dem_cells", "velocity_cells", "seasonal_balance", "glacier_outlines", "grid_lines",
    "flux_sheets", "ensemble_runs", "posterior_samples", "option_layers", "option_keys", "param_specs",
    "option_presets", "run_choices", "regional_fields",
]


def duckdb_result(sql: str, root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, root: str, digits: int = 9) -> tuple[bool, str]:
    """(equal, message) for a Spark result and a DuckDB statement over ``root``."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_result(sql, root)
    if scols != dcols:
        return False, f"columns differ: spark {scols} duckdb {dcols}"
    a = Counter(tuple(_norm(v, digits) for v in r) for r in srows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return False, f"spark {len(srows)} rows, duckdb {len(drows)} rows; only spark: {only_s}; only duckdb: {only_d}"
