"""Model forcing from other models' output: the regional model's months and the yearly climate table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.model import FINE_100, ICE_DENSITY, WRF_2500
from nunatak.operators.fill import filled_outward, filled_smoothly
from nunatak.operators.grid import grid_cells
from nunatak.operators.remap import apply_weights, bilinear_weights, maybe_broadcast
from nunatak.plans.balance import balance_forcing_build, model_targets
from nunatak.plans.forcing import temperature_forcing_yearly
from nunatak.plans.grids import region_grids, rotated_remap_weights, rotated_source_index
from nunatak.session import spread_groups
from nunatak.sources.descriptors import GridSpec
from nunatak.sources.tables import read_table

MONTH = ["run_id", "year", "month"]
#: What the regional model writes for a missing value, besides null and NaN.
MISSING = -9999.0
#: Balance of cells without glacier: melts any ice that the model puts there.
NO_BALANCE = -200000.0
CONTROL_RUN = 1


def regional_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivered months of the regional model without missing values; balance counts on glacier cells only."""
    value = lambda c: F.when(~F.isnan(c) & (F.col(c) != MISSING), F.col(c))
    return read_table(spark, root, "regional_fields").select(
        *MONTH, "iy", "ix", "mask", F.when(F.col("mask") != 0, value("smb")).alias("smb"), value("tas").alias("tas"), (value("pr") / ICE_DENSITY).alias("pr")
    )


def _remapped(spark: SparkSession, root: str) -> tuple[GridSpec, DataFrame]:
    """The model grid, and per month and cell what the regional model's surrounding cells give.

    Months of which no record is near the model grid have one row without a cell. The rows of a month are in one
    partition: records are dealt out by month, as they are far fewer than the cells that they give.
    """
    grids = region_grids(spark, root)
    source, target = grids["rot_005"], grids["fine_1000"]
    records = spread_groups(regional_records(spark, root), MONTH).withColumnsRenamed({"iy": "src_iy", "ix": "src_ix"})
    at = rotated_source_index(source, target, grid_cells(spark, target.nx, target.ny))
    nearest = at.select(
        F.col("iy").alias("dst_iy"), F.col("ix").alias("dst_ix"), F.round("fy").cast("int").alias("src_iy"), F.round("fx").cast("int").alias("src_ix"),
        F.lit(None).cast("double").alias("w"),
    )
    links = rotated_remap_weights(spark, root).unionByName(nearest)
    linked = records.join(maybe_broadcast(links, target.nx * target.ny * 5), ["src_iy", "src_ix"], "left")
    mean = lambda c: (F.sum(F.col("w") * F.col(c)) / F.sum(F.when(F.col(c).isNotNull(), F.col("w")))).alias(c)
    cells = linked.groupBy(*MONTH, "dst_iy", "dst_ix").agg(
        mean("smb"), mean("tas"), mean("pr"), F.max(F.when(F.col("w").isNull(), F.col("mask"))).alias("mask")
    )
    return target, cells


def _field(rows: pd.DataFrame, name: str, shape: tuple[int, int]) -> np.ndarray:
    """Column ``name`` of one month as a grid, NaN where there is no value."""
    near = rows[rows.dst_iy.notna()]
    out = np.full(shape, np.nan)
    out[near.dst_iy.astype(int), near.dst_ix.astype(int)] = near[name]
    return out


def _nullable(field: np.ndarray) -> pd.array:
    return pd.array(field.ravel(), dtype="Float64")


def regional_smooth_fill(spark: SparkSession, root: str) -> DataFrame:
    """Remapped temperature and precipitation on every cell, with gaps filled by the smoothest surface.

    Every filled value is the mean of its edge neighbours, within a relative 1e-6. A group is one run and month.
    """
    target, cells = _remapped(spark, root)
    shape = (target.ny, target.nx)

    def whole_month(rows: pd.DataFrame) -> pd.DataFrame:
        iy, ix = np.indices(shape)
        out = {k: rows[k].iloc[0] for k in MONTH} | {"iy": iy.ravel(), "ix": ix.ravel()}
        given = {c: _field(rows, c, shape) for c in ("tas", "pr")}
        filled = {c: _nullable(filled_smoothly(f)) for c, f in given.items()}
        gaps = {f"{c}_gap": np.isnan(f).ravel() for c, f in given.items()}
        return pd.DataFrame(out | filled | gaps)

    schema = "run_id long, year int, month int, iy int, ix int, ice_surface_temp double, precipitation double, temp_filled boolean, precip_filled boolean"
    named = ["ice_surface_temp", "precipitation", "temp_filled", "precip_filled"]
    return cells.groupBy(*MONTH).applyInPandas(lambda rows: whole_month(rows).set_axis([*MONTH, "iy", "ix", *named], axis=1), schema)


def regional_forcing_build(spark: SparkSession, root: str) -> DataFrame:
    """Monthly forcing on every cell of the 1 km grid from the regional model's rotated grid.

    Balance counts on glacier cells only and is -200000 where none of a cell's corners has it.
    Gaps in temperature and precipitation are filled from their surroundings. A group is one
    run and month of the model grid, whatever the number of months.
    """
    target, cells = _remapped(spark, root)
    shape = (target.ny, target.nx)

    def whole_month(rows: pd.DataFrame) -> pd.DataFrame:
        iy, ix = np.indices(shape)
        smb = _field(rows, "smb", shape)
        out = pd.DataFrame({"iy": iy.ravel(), "ix": ix.ravel(), "climatic_mass_balance": np.where(np.isnan(smb), NO_BALANCE, smb).ravel()})
        for name, column in (("tas", "ice_surface_temp"), ("pr", "precipitation")):
            out[column] = _nullable(filled_outward(_field(rows, name, shape))[0])
        out["mask"] = _nullable(_field(rows, "mask", shape)).astype("Int32")
        for k, name in enumerate(MONTH):
            out.insert(k, name, rows[name].iloc[0])
        return out

    return cells.groupBy(*MONTH).applyInPandas(
        whole_month,
        "run_id long, year int, month int, iy int, ix int, climatic_mass_balance double, ice_surface_temp double, precipitation double, mask int",
    )


def write_regional_forcing(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the monthly forcing and, from it, the mean of each calendar month over the years."""
    paths = {"monthly": f"{out_dir.rstrip('/')}/monthly", "climatology": f"{out_dir.rstrip('/')}/climatology"}
    regional_forcing_build(spark, root).write.mode("overwrite").partitionBy("year").parquet(paths["monthly"])
    months = spark.read.parquet(paths["monthly"]).groupBy("run_id", "month", "iy", "ix")
    means = months.agg(*[F.avg(c).alias(c) for c in ("climatic_mass_balance", "ice_surface_temp", "precipitation")], F.count(F.lit(1)).alias("n_years"))
    means.write.mode("overwrite").parquet(paths["climatology"])
    return paths


def climate_forcing_build(spark: SparkSession, root: str) -> DataFrame:
    """Yearly forcing on the 100 m model cells: measured balance beside the control run's air temperature.

    Cells or years without a modelled temperature keep their balance.
    """
    control = temperature_forcing_yearly(spark, root).where(F.col("run_id") == CONTROL_RUN)
    weights = bilinear_weights(model_targets(spark, root), WRF_2500, FINE_100, require_inside=False)
    temperature = apply_weights(control, weights, ["tas_mean"], ["year"]).withColumnRenamed("tas_mean", "ice_surface_temp")
    return balance_forcing_build(spark, root).join(temperature, ["year", "iy", "ix"], "left").select(
        "year", "iy", "ix", "time", "time_lo", "time_hi", "climatic_mass_balance", "ice_surface_temp"
    )


def write_climate_forcing(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the yearly forcing and, from it, the mean of each cell over all years."""
    paths = {"yearly": f"{out_dir.rstrip('/')}/yearly", "mean": f"{out_dir.rstrip('/')}/mean"}
    climate_forcing_build(spark, root).write.mode("overwrite").partitionBy("year").parquet(paths["yearly"])
    cells = spark.read.parquet(paths["yearly"]).groupBy("iy", "ix")
    cells.agg(F.avg("climatic_mass_balance").alias("climatic_mass_balance"), F.avg("ice_surface_temp").alias("ice_surface_temp")).write.mode("overwrite").parquet(paths["mean"])
    return paths
