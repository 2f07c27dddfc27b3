"""Scans of cell tables: variable selection, year ranges, raster nodata, CSV with schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.missing import valid
from nunatak.sources.descriptors import parse_grid_descriptors
from nunatak.sources.tables import SCHEMAS


def scan_cells(spark: SparkSession, path: str, variables: Sequence[str], keys: Sequence[str] = ("time", "iy", "ix")) -> DataFrame:
    """Open a cell table and pick variables by name (the other columns are never read)."""
    return spark.read.parquet(path).select(*keys, *variables)


def scan_years(spark: SparkSession, path: str, first: int, last: int, year_col: str = "year") -> DataFrame:
    """A cell table partitioned by year, limited to [first, last] by partition pruning."""
    return spark.read.parquet(path).where(F.col(year_col).between(first, last))


def scan_raster_nodata(df: DataFrame, value_col: str, nodata_at: float) -> DataFrame:
    """Raster values at or above the declared nodata value (and NaN) become null."""
    return df.withColumn(value_col, valid(value_col, nodata_at))


def read_grid_descriptors(spark: SparkSession, path: str) -> DataFrame:
    """Descriptor text files (one grid per file) to one row per grid.

    The file name (without extension) is the grid id; line numbers keep the order.
    """
    lines = spark.read.text(path).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+?)(\.[^./]*)?$", 1).alias("grid_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_grid_descriptors(lines)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Header CSV read with the explicit schema of table ``name`` (no inference)."""
    return spark.read.schema(SCHEMAS[name]).option("header", True).csv(path)
