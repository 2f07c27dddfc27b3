"""Daily cells stored by date and area together, so that a region's years are read without the rest.

Rows are sorted along a curve that goes through months, grid rows and columns at once, so that
a file holds a few months of a small area. A table beside the store says which days and cells
each file holds, and readers open only the files that can hold what they ask for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Grid rows and columns of a tile.
TILE_Y, TILE_X = 24, 30
#: Rows of a file at most.
FILE_ROWS = 4_000_000


def curve(*places: Column, bits: int = 12) -> Column:
    """The place on a curve through all of ``places``, whole numbers under 2 ** ``bits``: their bits taken in turns."""
    one = lambda p, k, at: F.shiftleft(F.shiftright(p.cast("long"), k).bitwiseAND(F.lit(1).cast("long")), at)
    turns = [one(p, k, k * len(places) + n) for k in range(bits) for n, p in enumerate(places)]
    return sum(turns[1:], turns[0])


def write_store(cells: DataFrame, path: str, file_rows: int = FILE_ROWS) -> None:
    """Write clean daily cells to the new folder ``path``: the rows under ``cells``, what each file holds under ``files``."""
    month = (F.year("day") - 1900) * 12 + F.month("day")
    placed = cells.withColumn("_place", curve(month, F.floor(F.col("iy") / TILE_Y), F.floor(F.col("ix") / TILE_X)))
    order = ["_place", "day", "iy", "ix", "run_id"]
    placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_place").write.option("maxRecordsPerFile", file_rows).parquet(f"{path}/cells")
    held = cells.sparkSession.read.parquet(f"{path}/cells").groupBy(F.col("_metadata.file_path").alias("file"))
    held.agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{k}_{c}") for c in ("day", "iy", "ix") for k, f in (("min", F.min), ("max", F.max))]).write.parquet(f"{path}/files")


@dataclass
class Selection:
    """Rows asked for, and how many of the store's files hold them."""

    rows: DataFrame
    files_read: int
    files_stored: int


def read_store(spark: SparkSession, path: str, days: tuple[dt.date, dt.date], iy: tuple[int, int], ix: tuple[int, int]) -> Selection:
    """Stored cells from the first to the last of ``days``, ``iy`` and ``ix``, both included."""
    asked = {"day": days, "iy": iy, "ix": ix}
    files = spark.read.parquet(f"{path}/files")
    meets = [(F.col(f"max_{c}") >= F.lit(a)) & (F.col(f"min_{c}") <= F.lit(b)) for c, (a, b) in asked.items()]
    names = [r.file for r in files.where(meets[0] & meets[1] & meets[2]).select("file").collect()]
    stored = spark.read.parquet(f"{path}/cells")
    rows = spark.read.schema(stored.schema).parquet(*names) if names else stored.limit(0)
    for c, (a, b) in asked.items():
        rows = rows.where(F.col(c).between(F.lit(a), F.lit(b)))
    return Selection(rows, len(names), files.count())


def catalogue(spark: SparkSession, path: str) -> DataFrame:
    """What the store holds of each year and tile."""
    tiles = spark.read.parquet(f"{path}/cells").groupBy(F.year("day").alias("year"), F.floor(F.col("iy") / TILE_Y).cast("int").alias("tile_y"), F.floor(F.col("ix") / TILE_X).cast("int").alias("tile_x"), "run_id")
    # first by run, so that distinct runs need no second copy of the rows
    runs = tiles.agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("a"), F.max("day").alias("b"), F.min("ice_surface_temp").alias("c"), F.max("ice_surface_temp").alias("d"))
    return runs.groupBy("year", "tile_y", "tile_x").agg(
        F.sum("n").alias("n_cell_days"), F.count(F.lit(1)).alias("n_runs"), F.min("a").alias("first_day"), F.max("b").alias("last_day"), F.min("c").alias("min_temp"), F.max("d").alias("max_temp")
    )
