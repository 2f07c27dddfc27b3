"""The sector mass-balance workbook: unpivot, group, running totals, bands, totals.

``flux_sheets`` has one wide row per sheet line (line 0 labels, 1..19 sectors, 20
the workbook's own totals) with a value and sigma column per year. All statistics
start from the long table of lines 1..19.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nunatak.operators.flux import major_sector, rss, running_total, sigma_band, sum_by_group, unpivot_years
from nunatak.sources.tables import FLUX_YEARS, read_table

SHEETS = ["calving", "smb_ds", "dvol_ds", "discharge", "smb", "melt"]
GROUP_KEYS = ["sheet", "basin_id", "sector_group", "year"]


def sector_lines(sheets: DataFrame) -> DataFrame:
    """Lines 1..19 of every sheet (drops the label and total lines)."""
    return sheets.where(F.col("line").between(1, 19))


def unpivot_sheets(sheets: DataFrame) -> DataFrame:
    return unpivot_years(sector_lines(sheets), FLUX_YEARS, ["sheet", "basin_id", "line", "sector"])


def flux_sheet_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per sheet, basin, sector line and year with value and sigma."""
    return unpivot_sheets(read_table(spark, root, "flux_sheets")).select(
        "sheet", "basin_id", "line", "sector", "year", "val", "sigma"
    )


def group_totals(long: DataFrame, sigma: str = "rss") -> DataFrame:
    df = long.withColumn("sector_group", major_sector("sector"))
    return sum_by_group(df, GROUP_KEYS, sigma=sigma)


def sector_group_totals(spark: SparkSession, root: str) -> DataFrame:
    """Values summed by major sector with root-sum-square sigmas."""
    return group_totals(flux_sheet_unpivot(spark, root)).select(*GROUP_KEYS, "val", "sigma", "n_lines")


def running_totals(groups: DataFrame) -> DataFrame:
    return running_total(groups, ["sheet", "basin_id", "sector_group"], ["year"], ["val", "sigma"])


def flux_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative value and sigma over years per sheet, basin and major sector."""
    return running_totals(sector_group_totals(spark, root)).select(*GROUP_KEYS, "cum_val", "cum_sigma")


def year_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("sheet", "basin_id", "year").agg(F.sum("val").alias("total"), rss("sigma").alias("sigma"))


def flux_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet, basin and year: total over all sectors and RSS of the sector sigmas."""
    return year_totals(sector_group_totals(spark, root))


def flux_sigma_band(spark: SparkSession, root: str) -> DataFrame:
    """Lower and upper one-sigma band per sheet, basin, major sector and year."""
    lo, hi = sigma_band()
    return sector_group_totals(spark, root).select(*GROUP_KEYS, lo.alias("lower"), hi.alias("upper"))


def flux_trends(groups: DataFrame) -> DataFrame:
    """Line through each sector's yearly values, weighted by 1 / sigma^2, with the standard error of its slope.

    Years count if they have a value and a sigma above 0. With fewer than two of them there is no slope.
    """
    sector = Window.partitionBy("sheet", "basin_id", "sector_group")
    val, sigma = F.nanvl("val", F.lit(None)), F.nanvl("sigma", F.lit(None))
    years = groups.withColumn("w", F.when(val.isNotNull() & (sigma > 0), 1 / (sigma * sigma)))
    mean = lambda c: F.sum(F.col("w") * F.col(c)).over(sector) / F.sum("w").over(sector)
    # distances from the weighted means: sums of squares of the years themselves would lose digits
    years = years.withColumns({"mean_val": mean("val"), "dx": F.col("year") - mean("year")})
    spread = F.sum(F.col("w") * F.col("dx") * F.col("dx"))
    enough = lambda c: F.when(F.count("w") > 1, c)
    return years.groupBy("sheet", "basin_id", "sector_group").agg(
        F.count("w").alias("n_years"),
        enough(F.sum(F.col("w") * F.col("dx") * (F.col("val") - F.col("mean_val"))) / spread).alias("slope"),
        enough(1 / F.sqrt(spread)).alias("slope_sigma"),
        F.max("mean_val").alias("weighted_mean"),
    )


def sector_flux_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trend of every major sector's yearly flux, in Gt per year per year, with its standard error."""
    return flux_trends(sector_group_totals(spark, root))


def wide_by_sheet(groups: DataFrame, anchor: str = "calving", sheets=SHEETS) -> DataFrame:
    """One row per (basin, major sector, year) of the anchor sheet, every sheet side by side.

    One conditional aggregation replaces the fold of left joins; keys found only in
    other sheets are dropped, as a left join anchored on the first sheet would do.
    """
    aggs = [F.max(F.when(F.col("sheet") == anchor, F.lit(1))).alias("_anchor")]
    for s in sheets:
        aggs.append(F.max(F.when(F.col("sheet") == s, F.col("val"))).alias(s))
        aggs.append(F.max(F.when(F.col("sheet") == s, F.col("sigma"))).alias(f"{s}_sigma"))
    w = groups.groupBy("basin_id", "sector_group", "year").agg(*aggs)
    cols = [c for s in sheets for c in (s, f"{s}_sigma")]
    return w.where(F.col("_anchor") == 1).select("basin_id", "sector_group", "year", *cols)


def flux_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet's group value and sigma side by side per basin, major sector and year."""
    return wide_by_sheet(sector_group_totals(spark, root))


def duplicate_sectors(sheets: DataFrame) -> DataFrame:
    df = sector_lines(sheets).where(F.col("sector").isNotNull())
    g = df.groupBy("sheet", "basin_id", "sector").agg(
        F.count(F.lit(1)).alias("n_lines"), F.array_sort(F.collect_list("line")).alias("lines")
    )
    return g.where(F.col("n_lines") > 1)


def flux_duplicate_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sector codes on more than one line of a sheet for a basin."""
    return duplicate_sectors(read_table(spark, root, "flux_sheets"))


def sector_report(groups: DataFrame) -> DataFrame:
    lo, hi = sigma_band()
    return running_totals(groups).select(*GROUP_KEYS, "val", "sigma", "cum_val", "cum_sigma", lo.alias("lower"), hi.alias("upper"))


def sector_mass_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """The sector table of the whole workbook job: group values, running totals, bands."""
    return sector_report(sector_group_totals(spark, root))


def write_sector_report(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Run the workbook job and write its three products under ``out_dir``.

    Writes the sector table, the yearly totals and the repeated-sector report; the
    group totals are computed once and cached for the two products built on them.
    """
    sheets = read_table(spark, root, "flux_sheets")
    groups = group_totals(unpivot_sheets(sheets)).persist()
    paths = {
        "sectors": f"{out_dir.rstrip('/')}/sectors",
        "year_totals": f"{out_dir.rstrip('/')}/year_totals",
        "duplicate_sectors": f"{out_dir.rstrip('/')}/duplicate_sectors",
    }
    try:
        sector_report(groups).write.mode("overwrite").partitionBy("sheet").parquet(paths["sectors"])
        year_totals(groups).write.mode("overwrite").parquet(paths["year_totals"])
        duplicate_sectors(sheets).write.mode("overwrite").parquet(paths["duplicate_sectors"])
    finally:
        groups.unpersist()
    return paths
