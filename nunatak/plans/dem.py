"""Elevation rasters, glacier outlines and model start grids on the 100 m grid.

``dem_cells`` is long (one row per cell and band). Band labels are compared trimmed
and lower-cased, and the float nodata value (1.70141e38) becomes null at the scan.
The wide table is built with one conditional aggregation instead of a pivot, so the
band list is fixed in the plan and no extra job discovers it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nunatak.functions.missing import clean_label, valid
from nunatak.functions.projection import ICECAP_LCC
from nunatak.model import DEM_BANDS, DEM_NODATA_AT, FINE_100, MAX_THICKNESS, RESOLUTIONS, SURVEY_YEARS
from nunatak.operators.coverage import outline_fractions
from nunatak.operators.grid import centre_x, centre_y, multi_resolution
from nunatak.operators.polygon import outline_cells, project_vertices, ring_edges, ring_vertex_counts, vertex_positions
from nunatak.sources.sinks import upsert_variables
from nunatak.sources.tables import read_table


def clean_bands(dem: DataFrame) -> DataFrame:
    """(iy, ix, band, value): band trimmed and lower-cased, nodata as null."""
    return dem.select("iy", "ix", clean_label("band").alias("band"), valid("elev", DEM_NODATA_AT).alias("value"))


def band_table(dem: DataFrame, bands=DEM_BANDS) -> DataFrame:
    """One row per cell present in any band; one column per band plus presence flags."""
    b = clean_bands(dem)
    aggs = []
    for name in bands:
        aggs.append(F.max(F.when(F.col("band") == name, F.col("value"))).alias(name))
        aggs.append(F.max(F.when(F.col("band") == name, F.lit(True))).alias(f"_has_{name}"))
    return b.groupBy("iy", "ix").agg(*aggs)


def dem_band_scan(spark: SparkSession, root: str) -> DataFrame:
    """Wide cell table: centre coordinates and one column per elevation band."""
    wide = band_table(read_table(spark, root, "dem_cells"))
    return wide.select("iy", "ix", centre_x(FINE_100).alias("x"), centre_y(FINE_100).alias("y"), *DEM_BANDS)


def thickness(usurf, topg):
    """Ice thickness usurf - topg, 0 where negative, null when either is null."""
    thk = usurf - topg
    return F.when(thk < 0, F.lit(0.0)).otherwise(thk)


def survey_thickness_from(wide: DataFrame, years=SURVEY_YEARS) -> DataFrame:
    """Per survey year of ``years`` and bed cell: surface, bed, clipped thickness and the constant mask.

    Both thickness and surface become 0 where the thickness exceeds 4000 m; all
    conditions read the values as they were before the statement.
    """
    surveys = F.array(*[F.struct(F.lit(y).alias("survey_year"), F.col(f"usurf_{y}").alias("usurf")) for y in years])
    df = wide.where(F.col("_has_topg")).select("iy", "ix", "topg", F.explode(surveys).alias("s"))
    df = df.select(F.col("s.survey_year").alias("survey_year"), "iy", "ix", "topg", F.col("s.usurf").alias("usurf"))
    thk = thickness(F.col("usurf"), F.col("topg"))
    too_thick = thk > F.lit(MAX_THICKNESS)
    return df.select(
        "survey_year",
        "iy",
        "ix",
        "topg",
        F.when(too_thick, F.lit(0.0)).otherwise(F.col("usurf")).alias("usurf"),
        F.when(too_thick, F.lit(0.0)).otherwise(thk).alias("thk"),
        F.when(F.col("topg").isNotNull(), F.lit(1)).cast("int").alias("ftt_mask"),
    )


def survey_thickness(spark: SparkSession, root: str) -> DataFrame:
    """Model start fields (surface, bed, thickness, mask) per survey year and 100 m cell."""
    return survey_thickness_from(band_table(read_table(spark, root, "dem_cells")))


def dem_block_average(spark: SparkSession, root: str) -> DataFrame:
    """Every band averaged to 500, 1000, 2000 and 4000 m blocks anchored at cell 0."""
    b = clean_bands(read_table(spark, root, "dem_cells"))
    return multi_resolution(
        b, 100, RESOLUTIONS, ["band"], {"value": F.avg("value"), "n_valid": F.count("value")}
    )


def _outlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "glacier_outlines")


def _cells(dem: DataFrame) -> DataFrame:
    return dem.select("iy", "ix").distinct()


def glacier_cells_from(outlines: DataFrame, cells: DataFrame) -> DataFrame:
    """(poly_id, iy, ix) of the given 100 m cells whose centre lies inside an outline."""
    inside = outline_cells(outlines, ICECAP_LCC, FINE_100.y0, FINE_100.dy, FINE_100.x0, FINE_100.dx)
    return inside.join(cells, ["iy", "ix"], "left_semi").select("poly_id", "iy", "ix")


def glacier_cells(spark: SparkSession, root: str) -> DataFrame:
    """Which 100 m cell centres lie inside which glacier outline."""
    dem = read_table(spark, root, "dem_cells")
    return glacier_cells_from(_outlines(spark, root), _cells(dem))


def glacier_cell_fractions(spark: SparkSession, root: str) -> DataFrame:
    """How much of each 100 m cell every glacier outline covers, cells at the margin included.

    The areas of an outline on the grid add up to its own area.
    """
    edges = ring_edges(project_vertices(vertex_positions(_outlines(spark, root)), ICECAP_LCC))
    g = FINE_100
    found = outline_fractions(edges, g.x_edge, g.dx, g.y_edge, g.dy, g.nx, g.ny)
    return found.select("poly_id", "iy", "ix", (F.col("area") * abs(g.dx * g.dy)).alias("area_m2"), F.col("area").alias("fraction"))


def outline_clip_fill(spark: SparkSession, root: str) -> DataFrame:
    """2010 surface kept inside glacier outlines, 0 elsewhere."""
    dem = read_table(spark, root, "dem_cells")
    surf = clean_bands(dem).where(F.col("band") == "usurf_2010").groupBy("iy", "ix").agg(F.max("value").alias("value"))
    inside = glacier_cells_from(_outlines(spark, root), _cells(dem)).select("iy", "ix").distinct().withColumn("inside", F.lit(True))
    df = surf.join(inside, ["iy", "ix"], "left")
    ins = F.coalesce(F.col("inside"), F.lit(False))
    return df.select(
        "iy", "ix", F.when(ins & F.col("value").isNotNull(), F.col("value")).otherwise(F.lit(0.0)).alias("usurf"), ins.alias("inside")
    )


def bootfile_build(spark: SparkSession, root: str) -> DataFrame:
    """Start grids at 500..4000 m: averaged bed, outline-cut surface, thickness and masks."""
    dem = read_table(spark, root, "dem_cells")
    b = clean_bands(dem).where(F.col("band").isin("topg", "usurf_2010"))
    inside = glacier_cells_from(_outlines(spark, root), _cells(dem)).select("iy", "ix").distinct().withColumn("inside", F.lit(True))
    b = b.join(inside, ["iy", "ix"], "left")
    surf_ok = (F.col("band") == "usurf_2010") & F.col("inside").isNotNull()
    blocks = multi_resolution(
        b,
        100,
        RESOLUTIONS,
        [],
        {
            "topg": F.avg(F.when(F.col("band") == "topg", F.col("value"))),
            "usurf": F.coalesce(F.avg(F.when(surf_ok, F.col("value"))), F.lit(0.0)),
        },
    )
    thk = F.col("usurf") - F.col("topg")
    thk = F.when(F.col("topg").isNotNull(), F.when((thk < 0) | (F.col("usurf") <= 0), F.lit(0.0)).otherwise(thk))
    out = blocks.withColumn("thk", thk)
    return out.select(
        "res",
        "by",
        "bx",
        "topg",
        "usurf",
        "thk",
        F.when(F.col("thk") > 0, F.lit(1.0)).otherwise(F.col("thk")).alias("ice_extent"),
        F.lit(1).cast("int").alias("ftt_mask"),
    )


def raster_band_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The 2010 surface table with the bed variable added from the bed band.

    Write the result with :func:`write_cell_version` as a new version of the table.
    """
    b = clean_bands(read_table(spark, root, "dem_cells"))
    existing = b.where(F.col("band") == "usurf_2010").groupBy("iy", "ix").agg(F.max("value").alias("usurf"))
    incoming = b.where(F.col("band") == "topg").groupBy("iy", "ix").agg(F.max("value").alias("topg"))
    return upsert_variables(existing, incoming).select("iy", "ix", "usurf", "topg")


def glacier_area_by_outline(spark: SparkSession, root: str) -> DataFrame:
    """Per outline: inside cells, ice-covered area and mean 2010 surface and thickness."""
    dem = read_table(spark, root, "dem_cells")
    outlines = _outlines(spark, root)
    members = glacier_cells_from(outlines, _cells(dem))
    st = survey_thickness_from(band_table(dem, ["topg", "usurf_2010"]), [2010]).select("iy", "ix", "usurf", "thk")
    j = members.join(st, ["iy", "ix"], "left")
    stats = j.groupBy("poly_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        (F.count(F.when(F.col("thk") > 0, F.lit(1))) * F.lit(0.01)).alias("ice_area_km2"),
        F.avg("usurf").alias("mean_usurf"),
        F.avg("thk").alias("mean_thk"),
    )
    names = outlines.groupBy("poly_id").agg(F.min(F.trim("name")).alias("name"))
    return stats.join(names, "poly_id", "left").select("poly_id", "name", "n_cells", "ice_area_km2", "mean_usurf", "mean_thk")


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (Spark has no built-in for it)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(c):
    """Name trimmed, inner blank runs collapsed to one blank, Unicode NFC; case kept."""
    return nfc(F.trim(F.regexp_replace(c, r"\s+", " ")))


def glacier_name_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per outline: cleaned name, ring and vertex counts, projected bounding box."""
    outlines = _outlines(spark, root)
    names = outlines.select("poly_id", "name").distinct().groupBy("poly_id").agg(F.min(clean_name(F.col("name"))).alias("name"))
    rings = ring_vertex_counts(outlines)
    counts = rings.groupBy("poly_id").agg(F.count(F.lit(1)).alias("n_rings"), F.sum("n").alias("n_vertices"))
    xy = project_vertices(outlines.select("poly_id", "ring_id", "seq", "lon", "lat"), ICECAP_LCC)
    box = xy.groupBy("poly_id").agg(
        F.min("x").alias("xmin"), F.max("x").alias("xmax"), F.min("y").alias("ymin"), F.max("y").alias("ymax")
    )
    return names.join(counts, "poly_id").join(box, "poly_id").select(
        "poly_id", "name", "n_rings", "n_vertices", "xmin", "xmax", "ymin", "ymax"
    )


def outline_projected_xy(spark: SparkSession, root: str) -> DataFrame:
    """Outline vertices projected to the grid's Lambert conformal conic, in metres."""
    v = _outlines(spark, root).select("poly_id", "ring_id", "seq", "lon", "lat")
    return project_vertices(v, ICECAP_LCC).select("poly_id", "ring_id", "seq", "x", "y")


def write_cell_version(df: DataFrame, path: str) -> None:
    """Write a new version of a cell table (a fresh path, never the one being read)."""
    df.write.mode("errorifexists").parquet(path)


def write_start_tables(spark: SparkSession, root: str, out_dir: str) -> None:
    """One model start table per survey year and one per resolution, under ``out_dir``."""
    survey_thickness(spark, root).write.mode("overwrite").partitionBy("survey_year").parquet(f"{out_dir.rstrip('/')}/survey")
    bootfile_build(spark, root).write.mode("overwrite").partitionBy("res").parquet(f"{out_dir.rstrip('/')}/boot")


def write_wide_cells(spark: SparkSession, root: str, path: str) -> None:
    """Write the wide elevation cell table."""
    dem_band_scan(spark, root).write.mode("overwrite").parquet(path)
