"""Balance, volume change and area of single glaciers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.functions.projection import ICECAP_LCC
from nunatak.model import FINE_100, ICE_DENSITY, SRC_500, SURVEY_YEARS
from nunatak.operators.polygon import outline_cells
from nunatak.plans.balance import season_sums
from nunatak.plans.dem import band_table, clean_bands, glacier_cells
from nunatak.sources.tables import read_table

INTERVALS = list(zip(SURVEY_YEARS, SURVEY_YEARS[1:]))


def glacier_year_cells(spark: SparkSession, root: str) -> DataFrame:
    """The 500 m cells of each outline with their seasonal and annual balance, for every year that has an annual one."""
    g = SRC_500
    inside = outline_cells(read_table(spark, root, "glacier_outlines"), ICECAP_LCC, g.y0, g.dy, g.x0, g.dx)
    return inside.join(season_sums(read_table(spark, root, "seasonal_balance")).where(F.col("annual").isNotNull()), ["iy", "ix"])


def glacier_balance_series(spark: SparkSession, root: str) -> DataFrame:
    """Yearly winter, summer and annual balance of each glacier, with its total and running total in gigatonnes."""
    g = SRC_500
    years = glacier_year_cells(spark, root).groupBy("poly_id", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        *[F.avg(c).alias(c) for c in ("winter", "summer", "annual")],
        (F.sum("annual") * F.lit(g.dx * g.dy / 1e12)).alias("mass_gt"),
    )
    so_far = Window.partitionBy("poly_id").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return years.withColumn("cumulative_gt", F.sum("mass_gt").over(so_far))


def glacier_equilibrium_line(spark: SparkSession, root: str) -> DataFrame:
    """Per glacier and year: how the balance rises with elevation, and at which elevation it is 0.

    The gradient is that of the least-squares line through the glacier's cells. Without two different
    elevations there is none; a flat line has no elevation of balance 0.
    """
    surface = clean_bands(read_table(spark, root, "dem_cells")).where((F.col("band") == "usurf_2010") & F.col("value").isNotNull())
    block = lambda c: F.floor(F.col(c) * FINE_100.dx / SRC_500.dx).cast("int").alias(c)
    elevation = surface.groupBy(block("iy"), block("ix")).agg(F.avg("value").alias("z"))
    lines = glacier_year_cells(spark, root).join(elevation, ["iy", "ix"]).groupBy("poly_id", "year").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.when(F.min("z") < F.max("z"), F.regr_slope("annual", "z")).alias("gradient"),
        F.avg("z").alias("mean_z"),
        F.avg("annual").alias("mean_annual"),
        F.avg((F.col("annual") > 0).cast("double")).alias("accumulation_share"),
    )
    ela = F.when(F.col("gradient") != 0, F.col("mean_z") - F.col("mean_annual") / F.col("gradient"))
    return lines.select("poly_id", "year", "n_cells", "gradient", ela.alias("ela"), "accumulation_share")


def glacier_mass_budget(spark: SparkSession, root: str) -> DataFrame:
    """Per glacier and survey interval: mass change from surface heights, summed surface balance, and their difference."""
    surfaces = band_table(read_table(spark, root, "dem_cells"))
    changes = F.array(*[
        F.struct(F.lit(a).alias("start_year"), F.lit(b).alias("end_year"), (F.col(f"usurf_{b}") - F.col(f"usurf_{a}")).alias("dh")) for a, b in INTERVALS
    ])
    inside = glacier_cells(spark, root).join(surfaces, ["iy", "ix"]).select("poly_id", F.inline(changes)).where(F.col("dh").isNotNull())
    change = inside.groupBy("poly_id", "start_year", "end_year").agg(F.count(F.lit(1)).alias("n_cells"), F.avg("dh").alias("mean_dh"))
    start = F.coalesce(*[F.when(F.col("year").between(a + 1, b), F.lit(a)) for a, b in INTERVALS])
    sums = glacier_balance_series(spark, root).groupBy("poly_id", start.alias("start_year")).agg(F.sum("annual").alias("total"), F.count(F.lit(1)).alias("years"))
    complete = F.when(F.col("years") == F.col("end_year") - F.col("start_year"), F.col("total"))
    out = change.join(sums, ["poly_id", "start_year"], "left").withColumn("geodetic", F.col("mean_dh") * F.lit(ICE_DENSITY)).withColumn("surface_balance", complete)
    return out.select(
        "poly_id", "start_year", "end_year", "n_cells", "mean_dh", "geodetic", "surface_balance", (F.col("geodetic") - F.col("surface_balance")).alias("residual")
    )


def glacier_inventory_check(spark: SparkSession, root: str) -> DataFrame:
    """Each glacier's area on the 100 m grid against the published one, and ids that only one side has."""
    area = F.col("area_km2")
    cells = glacier_cells(spark, root).groupBy("poly_id").agg((F.count(F.lit(1)) * F.lit(0.01)).alias("cell_km2"))
    outlines = read_table(spark, root, "glacier_outlines").select("poly_id").distinct().withColumn("in_outlines", F.lit(True))
    published = read_table(spark, root, "glacier_inventory").groupBy("poly_id").agg(
        F.max(F.when(~F.isnan(area) & (area > 0), area)).alias("inventory_km2"), F.lit(True).alias("in_inventory")
    )
    out = outlines.join(published, "poly_id", "full").join(cells, "poly_id", "left")
    return out.select(
        "poly_id", F.coalesce("in_outlines", F.lit(False)).alias("in_outlines"), F.coalesce("in_inventory", F.lit(False)).alias("in_inventory"),
        "cell_km2", "inventory_km2", ((F.col("cell_km2") - F.col("inventory_km2")) / F.col("inventory_km2")).alias("rel_diff"),
    )
