"""Monthly forcing remapped from the 2.5 km weather-model grid to the 1 km model grid.

Weight tables are generated from the grid definitions (all cells of the target grid;
size nx*ny*4 at most, known on the driver) and broadcast behind that bound. The
monthly table joins them on the source cell and aggregates per (run, month, target).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.model import FINE_1000, WRF_2500
from nunatak.operators.fill import filled_outward
from nunatak.operators.grid import grid_cells
from nunatak.operators.remap import apply_weights, bilinear_weights, conservative_weights, remap_conservative2
from nunatak.plans.forcing import VALUES, clean_daily_cells, monthly_stats
from nunatak.session import spread_groups
from nunatak.sources.tables import read_table

KEYS = ["run_id", "month"]


def _targets(spark: SparkSession) -> DataFrame:
    return grid_cells(spark, FINE_1000.nx, FINE_1000.ny)


def _monthly_around_target(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forcing of the source cells that the target grid can use: those below it and two more on each side.

    Every step before the remap works cell by cell, so other cells needn't be read.
    """
    s, t = WRF_2500, FINE_1000
    near = lambda i, s0, ds, t0, dt, n: F.col(i).between(int((t0 - s0) // ds) - 2, int((t0 + n * dt - s0) // ds) + 3)
    raw = read_table(spark, root, "daily_fields").where(near("ix", s.x0, s.dx, t.x0, t.dx, t.nx) & near("iy", s.y0, s.dy, t.y0, t.dy, t.ny))
    return monthly_stats(clean_daily_cells(raw))


def forcing_remap_bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Bilinear remap of the monthly forcing to the 1 km model grid."""
    monthly = _monthly_around_target(spark, root)
    w = bilinear_weights(_targets(spark), WRF_2500, FINE_1000, require_inside=False)
    bound = FINE_1000.nx * FINE_1000.ny * 4
    return apply_weights(monthly, w, VALUES, KEYS, weights_rows_bound=bound)


def forcing_remap_conservative(spark: SparkSession, root: str) -> DataFrame:
    """First-order conservative remap by overlap area; ``covered_fraction`` of each target."""
    monthly = _monthly_around_target(spark, root)
    w = conservative_weights(_targets(spark), WRF_2500, FINE_1000).drop("ox", "oy")
    bound = FINE_1000.nx * FINE_1000.ny * 9
    out = apply_weights(monthly, w, VALUES, KEYS, weights_rows_bound=bound, weight_sum_as="_wsum")
    area = abs(FINE_1000.dx * FINE_1000.dy)
    return out.withColumn("covered_fraction", out["_wsum"] / area).drop("_wsum")


def forcing_remap_conservative2(spark: SparkSession, root: str) -> DataFrame:
    """Second-order conservative remap: overlap weights plus a gradient correction."""
    monthly = _monthly_around_target(spark, root)
    w = conservative_weights(_targets(spark), WRF_2500, FINE_1000)
    bound = FINE_1000.nx * FINE_1000.ny * 9
    return remap_conservative2(monthly, w, VALUES, KEYS, WRF_2500, weights_rows_bound=bound)


def _filled_month(rows: pd.DataFrame) -> pd.DataFrame:
    """One run and month on the whole target grid: each sweep gives empty cells the mean of their filled edge neighbours."""
    shape = (FINE_1000.ny, FINE_1000.nx)
    filled = {}
    for v in VALUES:
        field = np.full(shape, np.nan)
        field[rows.iy, rows.ix] = rows[v]
        filled[v], sweep = filled_outward(field)
    iy, ix = np.indices(shape)
    out = {"run_id": rows.run_id.iloc[0], "month": rows.month.iloc[0], "iy": iy.ravel(), "ix": ix.ravel()}
    return pd.DataFrame(out | {v: f.ravel() for v, f in filled.items()} | {"sweep": sweep.ravel()})


def forcing_remap_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forcing on every cell of the 1 km grid: conservative remap, then gaps filled from their neighbours.

    A group is one run and month of the grid, 50,000 cells at most. The rows before filling are few, so groups are
    dealt to a given number of partitions; else adaptive execution would put them all into one.
    """
    schema = "run_id long, month date, iy int, ix int, " + ", ".join(f"{v} double" for v in VALUES) + ", sweep int"
    source = forcing_remap_conservative(spark, root).select(*KEYS, "iy", "ix", *VALUES)
    return spread_groups(source, KEYS).groupBy(*KEYS).applyInPandas(_filled_month, schema)
