"""Writing jobs: keyed ingest, resumable yearly batches, the delivery stream, writers."""

import os

from pyspark.sql import functions as F

from nunatak.plans import ensembles, flux_report, forcing
from nunatak.sources.sinks import write_cells
from nunatak.sources.tables import read_table


def as_set(df, cols=None):
    cols = cols or df.columns
    return set(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def deliveries(spark, data_dir, parts=3):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "daily_fields")
    bucket = F.pmod(F.hash("src_file", "ingest_ts", "iy"), F.lit(parts))
    return raw, [raw.where(bucket == k) for k in range(parts)]


def test_cells_written_in_time_order(spark, data_dir, scratch):
    cells = forcing.daily_forcing_ingest(spark, os.path.join(data_dir, "sf0.001")).withColumnRenamed("day", "time")
    write_cells(cells, f"{scratch}/cells")
    back = spark.read.parquet(f"{scratch}/cells")
    assert back.count() == cells.count()
    years = [d for d in os.listdir(f"{scratch}/cells") if d.startswith("year=")]
    assert years
    import pyarrow.parquet as pq

    for y in years:
        for f in os.listdir(f"{scratch}/cells/{y}"):
            if f.endswith(".parquet"):
                t = pq.read_table(f"{scratch}/cells/{y}/{f}").column("time").to_pylist()
                assert t == sorted(t)


def test_ensemble_csv_round_trip(spark, data_dir, scratch):
    draw = ensembles.latin_hypercube_draw(spark, os.path.join(data_dir, "sf0.001"), n=12)
    ensembles.write_csv_indexed(draw, f"{scratch}/ens")
    back = spark.read.option("header", True).option("inferSchema", True).csv(f"{scratch}/ens")
    assert back.columns[0] == "id" and back.count() == 12
    assert sorted(r.id for r in back.collect()) == list(range(12))
    got = {r.id: tuple(r)[1:] for r in back.collect()}
    for r in draw.collect():
        assert all(abs(a - b) <= 1e-12 * max(1.0, abs(a)) if isinstance(a, float) else a == b for a, b in zip(tuple(r)[1:], got[r.id]))


def test_ensemble_csv_parts_follow_id_order(spark, scratch):
    df = spark.range(0, 3000).select(F.col("id").cast("int").alias("id"), (F.col("id") * 0.5).alias("v"))
    ensembles.write_csv_indexed(df.repartition(7), f"{scratch}/big")
    parts = sorted(f for f in os.listdir(f"{scratch}/big") if f.startswith("part-"))
    ids = []
    for f in parts:
        with open(f"{scratch}/big/{f}") as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "id,v"
        ids += [int(x.split(",")[0]) for x in lines[1:]]
    assert ids == list(range(3000))


def test_run_scripts_one_per_run(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    scripts = ensembles.ensemble_run_scripts(spark, root)
    ensembles.write_run_scripts(scripts, f"{scratch}/scripts")
    dirs = [d for d in os.listdir(f"{scratch}/scripts") if d.startswith("run_id=")]
    assert len(dirs) == scripts.count()
    r = scripts.orderBy("run_id").first()
    assert r.args.startswith("-o " + r.out_file + " ") and r.unknown == sorted(r.unknown)


def test_sector_report_products(spark, data_dir, scratch):
    paths = flux_report.write_sector_report(spark, os.path.join(data_dir, "sf0.001"), scratch)
    for p in paths.values():
        assert spark.read.parquet(p).count() >= 0


def test_start_tables_and_products_are_written_per_key(spark, data_dir, scratch):
    from nunatak.plans import balance, dem, velocity

    root = os.path.join(data_dir, "sf0.001")
    dem.write_start_tables(spark, root, scratch)
    assert sorted(d for d in os.listdir(f"{scratch}/survey") if d.startswith("survey_year=")) == [
        f"survey_year={y}" for y in (1986, 1997, 2004, 2010)
    ]
    assert sorted(d for d in os.listdir(f"{scratch}/boot") if d.startswith("res=")) == ["res=1000", "res=2000", "res=4000", "res=500"]
    velocity.write_velocity_products(spark, root, f"{scratch}/vel")
    assert any(d.startswith("res=") for d in os.listdir(f"{scratch}/vel"))
    forcing.write_period_tables(spark, root, f"{scratch}/forcing")
    assert spark.read.parquet(f"{scratch}/forcing/monthly").count() == forcing.monthly_forcing_stats(spark, root).count()
    w = balance.bilinear_weights_job(spark, root)
    balance.write_weights(w, f"{scratch}/weights")
    assert spark.read.parquet(f"{scratch}/weights").count() == w.count()
    dem.write_cell_version(dem.raster_band_upsert(spark, root), f"{scratch}/cells_v2")
    again = dem.raster_band_upsert(spark, root)
    assert as_set(spark.read.parquet(f"{scratch}/cells_v2")) == as_set(again)


def test_balance_forcing_written_from_one_weight_table(spark, data_dir, scratch):
    from nunatak.plans import balance

    root = os.path.join(data_dir, "sf0.001")
    paths = balance.write_balance_forcing(spark, root, scratch)
    got = spark.read.parquet(paths["forcing"]).select("year", "iy", "ix", "time", "time_lo", "time_hi", "climatic_mass_balance")
    assert as_set(got) == as_set(balance.balance_forcing_build(spark, root))


def test_clean_ensemble_written_with_quarantine(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    paths = ensembles.write_clean_ensemble(spark, root, scratch)
    clean = spark.read.parquet(paths["clean"])
    q = spark.read.parquet(paths["quarantine"])
    raw_ids = read_table(spark, root, "ensemble_runs").select(ensembles.normalize_run_id("id")).distinct().count()
    assert clean.select("run_id").distinct().count() == clean.count()
    assert clean.count() + q.select("run_id").distinct().count() == raw_ids


def test_upsert_rewrites_only_touched_partitions(spark, scratch):
    from nunatak.sources.sinks import upsert_by_key

    first = spark.createDataFrame([(1, 1, 1.0, 1), (2, 2, 2.0, 1)], "year int, k int, v double, o int")
    upsert_by_key(spark, first, f"{scratch}/t", ["year", "k"], ["o"], "year")
    # an older version of key 2 arrives late and must not win; a new key joins year 2
    later = spark.createDataFrame([(2, 2, 5.0, 2), (2, 2, 9.0, 0), (2, 3, 6.0, 1)], "year int, k int, v double, o int")
    upsert_by_key(spark, later, f"{scratch}/t", ["year", "k"], ["o"], "year")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("year", "k", "v").collect())
    assert got == [(1, 1, 1.0), (2, 2, 5.0), (2, 3, 6.0)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
