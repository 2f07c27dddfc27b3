"""Writers: ordered cell tables, per-key outputs, and keyed upserts of Parquet tables.

Tables are plain Parquet folders partitioned by a column (usually ``year``). An upsert
rewrites only the partitions that the incoming rows touch: the merged rows are first
written to a new staging folder (the job never reads and overwrites the same path),
then copied over the affected partitions with dynamic partition overwrite. Rerunning
the same input produces the same table, so a job that stops half-way is resumed by
running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.operators.dedup import latest_by_key
from nunatak.session import scratch_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging only)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p):
        fs.delete(p, True)


def write_cells(df: DataFrame, path: str, order: Sequence[str] = ("time", "iy", "ix"), partition_by: str | None = "year") -> None:
    """Write a cell table ordered by time then cell, compressed, partitioned by year.

    Range partitioning on the full order key gives files that each cover a time span
    (and splits a heavily used time stamp across tasks by cell), and rows inside a file
    are sorted, so readers of a period touch few files.
    """
    # the partition column leads the sort so the writer keeps this order within files
    lead = [partition_by] if partition_by else []
    out = df.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*lead, *order)
    w = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def write_split(df: DataFrame, path: str, key: str, fmt: str = "parquet") -> None:
    """One output folder per value of ``key`` (per record time, per run, ...)."""
    df.write.mode("overwrite").partitionBy(key).format(fmt).save(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing what it held."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True)
    out.writeBytes(text)
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The first line of a small text file; empty if there is none."""
    row = spark.read.text(path).first() if path_exists(spark, path) else None
    return row.value if row else ""


def _swap(spark: SparkSession, staging: str, path: str, like: DataFrame, parts: Sequence[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``staging`` holds. Doing it again gives the same table."""
    staged = spark.read.schema(like.schema).parquet(staging).select(*like.columns)
    # dynamic overwrite as an option of this write only: other jobs of the session
    # (concurrent batches) keep their own overwrite mode
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def upsert_by_key(
    spark: SparkSession,
    incoming: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[str],
    partition_by: str | Sequence[str],
) -> None:
    """Merge ``incoming`` into the table at ``path``: per key the greatest ``order`` wins.

    Only partitions present in ``incoming`` are read and rewritten, so the write grows
    with the delivery rather than with the table; a second partition column (such as
    the run of a per-run delivery) narrows what a delivery rewrites. ``keys`` must
    include the partition columns. The table is read back with the schema of
    ``incoming``, so partition columns keep their types.

    The merged partitions are written beside the table first, and a file next to it names
    them until they have replaced the old ones. An upsert that finds such a file, left by
    one that was stopped, first finishes that replacement, so no earlier row is lost.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    pending = f"{path.rstrip('/')}.pending"
    if (stopped := read_text(spark, pending)) and path_exists(spark, stopped):
        _swap(spark, stopped, path, incoming, parts)
    payload = [c for c in incoming.columns if c not in keys and c not in order]
    exists = path_exists(spark, path)
    if exists:
        current = spark.read.schema(incoming.schema).parquet(path)
        # the touched partitions of one delivery: bounded by its calendar span and runs
        touched = incoming.select(*parts).distinct()
        current = current.join(touched, parts, "left_semi").select(*incoming.columns)
        merged_in = current.unionByName(incoming)
    else:
        merged_in = incoming
    merged = latest_by_key(merged_in, list(keys), list(order), payload).select(*incoming.columns)
    # range-cluster on (partitions, key) so that each task writes into few partition
    # folders and a large partition is still spread over several tasks
    rest = [F.col(k) for k in keys if k not in parts]
    merged = merged.repartitionByRange(*[F.col(p) for p in parts], *rest).sortWithinPartitions(*parts)
    if not exists:
        # a new table: nothing is read from the target, so it is written in place
        merged.write.mode("errorifexists").partitionBy(*parts).parquet(path)
        return
    staging = scratch_path(spark, "upsert-staging")
    merged.write.mode("overwrite").partitionBy(*parts).parquet(staging)
    write_text(spark, pending, staging)
    _swap(spark, staging, path, incoming, parts)
    write_text(spark, pending, "")
    # the staging copy is removed only after the swap succeeded, so a failed swap
    # leaves the merged rows of the touched partitions in place for a rerun or a look
    remove_own_folder(spark, staging)


def upsert_variables(existing: DataFrame, incoming: DataFrame, keys: Sequence[str] = ("iy", "ix")) -> DataFrame:
    """Add or replace the incoming variables on every row of ``existing``, matched by cell.

    The result is a new table version (write it to a new path); cells only in
    ``incoming`` are not added, and applying it twice gives the same rows.
    """
    new_vars = [c for c in incoming.columns if c not in keys]
    base = existing.drop(*[c for c in new_vars if c in existing.columns])
    return base.join(incoming, list(keys), "left")
