"""Seasonal mass balance: annual sums, remap to the 100 m model cells, yearly forcing.

The bilinear weight table depends only on the two grids and the set of target cells,
so it is built once, checkpointed in the shared checkpoint folder and reused by every
year; years are then one equi-join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.missing import clean_label, valid
from nunatak.functions.timefn import first_of_year, two_digit_year
from nunatak.model import BALANCE_FILL_AT, FINE_100, ICE_DENSITY, SRC_500
from nunatak.operators.fill import fill_gaps_tiled
from nunatak.operators.remap import apply_weights, bilinear_weights, nearest_source_index
from nunatak.session import reliable_checkpoint
from nunatak.sources.tables import read_table


def season_values(seasonal: DataFrame) -> DataFrame:
    """``year``, ``season``, cell and ``v``, the balance in kg m-2 or null, of every row."""
    return seasonal.select(
        two_digit_year("year_code").alias("year"),
        clean_label("season").alias("season"),
        "iy",
        "ix",
        (valid("b", BALANCE_FILL_AT) * F.lit(ICE_DENSITY)).alias("v"),
    )


def season_sums(seasonal: DataFrame) -> DataFrame:
    """``winter``, ``summer`` and ``annual`` balance per year and 500 m cell, in kg m-2.

    Repeated (year, season, cell) rows are averaged over their valid values; a cell
    needs rows of both seasons, and its sum is null when either season is missing.
    """
    g = season_values(seasonal).groupBy("year", "iy", "ix").agg(
        F.avg(F.when(F.col("season") == "winter", F.col("v"))).alias("winter"),
        F.avg(F.when(F.col("season") == "summer", F.col("v"))).alias("summer"),
        F.count(F.when(F.col("season") == "winter", F.lit(1))).alias("nw"),
        F.count(F.when(F.col("season") == "summer", F.lit(1))).alias("ns"),
    )
    g = g.where((F.col("nw") > 0) & (F.col("ns") > 0))
    return g.select("year", "iy", "ix", "winter", "summer", (F.col("winter") + F.col("summer")).alias("annual"))


def annual_balance_from(seasonal: DataFrame) -> DataFrame:
    """Winter + summer balance per year and 500 m cell, in kg m-2."""
    return season_sums(seasonal).select("year", "iy", "ix", F.col("annual").alias("climatic_mass_balance"))


def annual_balance(spark: SparkSession, root: str) -> DataFrame:
    """Annual surface mass balance per year and 500 m cell (kg m-2)."""
    return annual_balance_from(read_table(spark, root, "seasonal_balance"))


def model_targets(spark: SparkSession, root: str) -> DataFrame:
    """The 100 m model cells: distinct cells of the elevation rasters."""
    return read_table(spark, root, "dem_cells").select("iy", "ix").distinct()


def balance_weights(targets: DataFrame) -> DataFrame:
    return bilinear_weights(targets, SRC_500, FINE_100, require_inside=True)


def bilinear_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Bilinear weights from the 500 m balance grid to the 100 m model cells."""
    return balance_weights(model_targets(spark, root))


def write_weights(weights: DataFrame, path: str) -> None:
    """Persist a weight table once so every year (and later jobs) reuse it."""
    weights.write.mode("overwrite").parquet(path)


def _years_exploded(targets: DataFrame, annual: DataFrame) -> DataFrame:
    """Every target cell once per year of the annual table.

    Two-digit year codes give at most 100 distinct years, so they become a literal array:
    an expansion by a small dimension rather than a product of two data tables.
    """
    years = [r[0] for r in annual.select("year").distinct().collect()]
    return targets.withColumn("year", F.explode(F.array(*[F.lit(int(y)) for y in sorted(years)] or [F.lit(None).cast("int")]))).where(
        F.col("year").isNotNull()
    )


def remap_bilinear_years(annual: DataFrame, weights: DataFrame) -> DataFrame:
    """Every year of ``annual`` remapped to every target holding weights.

    The annual table is stored once, as its years are listed before it is joined.
    """
    annual = reliable_checkpoint(annual)
    remapped = apply_weights(annual, weights, ["climatic_mass_balance"], ["year"])
    targets = weights.select(F.col("dst_iy").alias("iy"), F.col("dst_ix").alias("ix")).distinct()
    full = _years_exploded(targets, annual)
    return full.join(remapped, ["year", "iy", "ix"], "left").select("year", "iy", "ix", "climatic_mass_balance")


def balance_remap_bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Each year's annual balance remapped bilinearly to the 100 m model cells."""
    annual = annual_balance(spark, root)
    weights = reliable_checkpoint(bilinear_weights_job(spark, root))
    return remap_bilinear_years(annual, weights)


def balance_gap_fill(spark: SparkSession, root: str, sweeps: int = 20) -> DataFrame:
    """Remapped annual balance with its gaps filled by neighbour-mean sweeps, year by year.

    A model cell whose bilinear corners held no value in a year (null after the remap)
    takes the mean of its four edge neighbours' values, repeated ``sweeps`` times;
    observed cells never change and a cell with no valued neighbour keeps its previous
    value. Each year is a field of its own: the year is a grouping key of the tiles
    (:func:`fill_gaps_tiled`), so all years are filled together in one shuffle.
    ``filled`` marks the cells that were missing after the remap.
    """
    remapped = balance_remap_bilinear(spark, root)
    out = fill_gaps_tiled(remapped, "climatic_mass_balance", sweeps, groups=["year"])
    return out.select("year", "iy", "ix", "climatic_mass_balance", "filled")


def balance_forcing_from(remapped: DataFrame) -> DataFrame:
    """Yearly forcing rows: missing set to 0, time = 1 January, bounds to next 1 January."""
    t = first_of_year("year")
    return remapped.select(
        "year",
        "iy",
        "ix",
        t.alias("time"),
        t.alias("time_lo"),
        first_of_year(F.col("year") + 1).alias("time_hi"),
        F.coalesce("climatic_mass_balance", F.lit(0.0)).alias("climatic_mass_balance"),
    )


def balance_forcing_build(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mass-balance forcing on the 100 m model cells with yearly time bounds."""
    return balance_forcing_from(balance_remap_bilinear(spark, root))


def balance_time_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly forcing over all years per 100 m model cell."""
    f = balance_forcing_build(spark, root)
    return f.groupBy("iy", "ix").agg(
        F.avg("climatic_mass_balance").alias("climatic_mass_balance"), F.count(F.lit(1)).alias("n_years")
    )


def balance_remap_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-neighbour remap of the annual balance to the 100 m model cells."""
    annual = reliable_checkpoint(annual_balance(spark, root))
    targets = model_targets(spark, root)
    x = F.lit(FINE_100.x0) + F.col("ix") * F.lit(FINE_100.dx)
    y = F.lit(FINE_100.y0) + F.col("iy") * F.lit(FINE_100.dy)
    t = targets.select(
        "iy",
        "ix",
        nearest_source_index(y, SRC_500.y0, SRC_500.dy, SRC_500.ny).alias("src_iy"),
        nearest_source_index(x, SRC_500.x0, SRC_500.dx, SRC_500.nx).alias("src_ix"),
    )
    full = _years_exploded(t, annual)
    src = annual.select("year", F.col("iy").alias("src_iy"), F.col("ix").alias("src_ix"), "climatic_mass_balance")
    return full.join(src, ["year", "src_iy", "src_ix"], "left").select(
        "year", "iy", "ix", "src_iy", "src_ix", "climatic_mass_balance"
    )


def write_balance_forcing(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write the weight table once, then the yearly forcing from it, ordered by time.

    The weights are written first and read back, so every year of the forcing uses
    that one table (and later jobs can reuse it).
    """
    from nunatak.sources.sinks import write_cells

    base = out_dir.rstrip("/")
    paths = {"weights": f"{base}/weights", "forcing": f"{base}/forcing"}
    write_weights(bilinear_weights_job(spark, root), paths["weights"])
    weights = spark.read.parquet(paths["weights"])
    forcing = balance_forcing_from(remap_bilinear_years(annual_balance(spark, root), weights))
    write_cells(forcing, paths["forcing"], order=("time", "iy", "ix"), partition_by="year")
    return paths
