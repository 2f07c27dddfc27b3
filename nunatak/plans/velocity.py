"""Satellite surface velocity: unit conversion, uncertainty, block averages, gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.missing import valid
from nunatak.model import FINE_100, RESOLUTIONS, VELOCITY_DIVIDE, VELOCITY_MULTIPLY
from nunatak.operators.fill import fill_gaps_tiled
from nunatak.operators.grid import centre_x, centre_y, multi_resolution
from nunatak.sources.tables import read_table

VELOCITY_VARS = ["vx", "vy", "vz", "v_mag", "sx", "sy"]


def scale_vars(df: DataFrame, names, multiply: float = VELOCITY_MULTIPLY, divide: float = VELOCITY_DIVIDE) -> DataFrame:
    """Multiply then divide every listed variable by constants (NaN becomes null first)."""
    return df.withColumns({n: valid(n) * F.lit(multiply) / F.lit(divide) for n in names})


def velocity_fields(vel: DataFrame) -> DataFrame:
    """Velocities in m/yr and the combined sigma sqrt(sx^2 + sy^2)."""
    df = scale_vars(vel, VELOCITY_VARS)
    return df.withColumn("sigma", F.sqrt(F.col("sx") * F.col("sx") + F.col("sy") * F.col("sy")))


def velocity_product(spark: SparkSession, root: str) -> DataFrame:
    """Speed and its uncertainty averaged to 500..4000 m blocks."""
    v = velocity_fields(read_table(spark, root, "velocity_cells"))
    return multi_resolution(
        v, 100, RESOLUTIONS, [],
        {"speed": F.avg("v_mag"), "speed_sigma": F.avg("sigma"), "n_cells": F.count(F.lit(1))},
    )


def velocity_error_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per 500..4000 m block: mean speed, its measurement sigma, the scatter of the speeds
    inside the block, and both combined.

    Speeds and sigmas as in :func:`velocity_product` (m per year; sigma =
    sqrt(sx^2 + sy^2)). ``n_valid`` counts valid speeds; ``speed_scatter`` is their
    sample standard deviation (null with fewer than two); ``speed_error`` =
    sqrt(speed_sigma^2 + speed_scatter^2), with the scatter taken as 0 when it is
    null, and null when no sigma is valid. One aggregation with partial aggregates on
    the map side, as the block averages.
    """
    v = velocity_fields(read_table(spark, root, "velocity_cells"))
    out = multi_resolution(
        v, 100, RESOLUTIONS, [],
        {
            "n_valid": F.count("v_mag"),
            "speed": F.avg("v_mag"),
            "speed_sigma": F.avg("sigma"),
            "speed_scatter": F.stddev_samp("v_mag"),
        },
    )
    scatter = F.coalesce(F.col("speed_scatter"), F.lit(0.0))
    err = F.sqrt(F.col("speed_sigma") * F.col("speed_sigma") + scatter * scatter)
    return out.select("res", "by", "bx", "n_valid", "speed", "speed_sigma", "speed_scatter", err.alias("speed_error"))


def velocity_subset_blocks(
    spark: SparkSession, root: str, xmin: float = 450000.0, xmax: float = 560000.0, ymin: float = 430000.0, ymax: float = 520000.0
) -> DataFrame:
    """Speed averaged to blocks inside a rectangle, anchored at its lower-left corner.

    The rectangle is turned into index bounds so the filter reaches the Parquet scan.
    """
    import math

    ix_lo = math.ceil((xmin - FINE_100.x0) / FINE_100.dx)
    ix_hi = math.floor((xmax - FINE_100.x0) / FINE_100.dx)
    iy_lo = math.ceil((ymin - FINE_100.y0) / FINE_100.dy)
    iy_hi = math.floor((ymax - FINE_100.y0) / FINE_100.dy)
    vel = read_table(spark, root, "velocity_cells").where(F.col("ix").between(ix_lo, ix_hi) & F.col("iy").between(iy_lo, iy_hi))
    x, y = centre_x(FINE_100), centre_y(FINE_100)
    vel = vel.where(x.between(xmin, xmax) & y.between(ymin, ymax))
    speed = valid("v_mag") * F.lit(VELOCITY_MULTIPLY) / F.lit(VELOCITY_DIVIDE)
    df = vel.select(x.alias("x"), y.alias("y"), speed.alias("speed"))
    res = F.array(*[F.lit(r) for r in RESOLUTIONS])
    df = df.withColumn("res", F.explode(res))
    df = df.withColumn("bx", F.floor((F.col("x") - F.lit(xmin)) / F.col("res")).cast("int"))
    df = df.withColumn("by", F.floor((F.col("y") - F.lit(ymin)) / F.col("res")).cast("int"))
    return df.groupBy("res", "by", "bx").agg(F.avg("speed").alias("speed"), F.count("speed").alias("n_valid"))


def velocity_gap_fill(spark: SparkSession, root: str, sweeps: int = 20) -> DataFrame:
    """Missing speeds filled by repeated 4-neighbour mean sweeps; observed cells fixed.

    Filled per 256 x 256 tile with a halo as wide as the number of sweeps (one
    shuffle, bounded groups); see :func:`fill_gaps_tiled`.
    """
    vel = read_table(spark, root, "velocity_cells").select("iy", "ix", valid("v_mag").alias("v_mag"))
    vel = vel.groupBy("iy", "ix").agg(F.max("v_mag").alias("v_mag"))
    return fill_gaps_tiled(vel, "v_mag", sweeps).select("iy", "ix", "v_mag", "filled")


def write_velocity_products(spark: SparkSession, root: str, out_dir: str) -> None:
    """One velocity block table per resolution (partition folders res=...)."""
    velocity_product(spark, root).write.mode("overwrite").partitionBy("res").parquet(out_dir)
