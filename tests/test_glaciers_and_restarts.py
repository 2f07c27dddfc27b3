"""Small cases worked out by hand: restarts of writing jobs, odd inputs, and jobs on single glaciers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from nunatak.functions.projection import ICECAP_LCC
from nunatak.model import SRC_500
from nunatak.operators import fields, timeaxis
from nunatak.plans import forcing_remap, glaciers, grids
from nunatak.plans.dem import clean_name
from nunatak.sources import sinks
from nunatak.sources.tables import read_table


def test_a_stopped_upsert_is_finished_by_the_next(spark, scratch):
    table = f"{scratch}/t"
    rows = lambda *r: spark.createDataFrame(r, "year int, k int, o int, v string")
    upsert = lambda df: sinks.upsert_by_key(spark, df, table, ["year", "k"], ["o"], "year")
    upsert(rows((1, 1, 1, "a"), (2, 1, 1, "b")))
    # stopped after the old partition was removed: what is to replace it lies in the staging folder
    rows((1, 1, 1, "a"), (1, 2, 1, "c")).write.partitionBy("year").parquet(f"{scratch}/staging")
    os.rename(f"{table}/year=1", f"{scratch}/gone")
    sinks.write_text(spark, f"{table}.pending", f"{scratch}/staging")
    upsert(rows((2, 2, 1, "d")))
    assert {tuple(r) for r in spark.read.parquet(table).select("year", "k", "v").collect()} == {(1, 1, "a"), (1, 2, "c"), (2, 1, "b"), (2, 2, "d")}


def test_days_of_a_365_day_calendar_count_from_the_whole_reference_date(spark):
    day = F.lit(dt.date(1990, 7, 2))
    r = spark.range(1).select(timeaxis.encode_time(day, "1990-7-1", "365_day").alias("n"), timeaxis.decode_time(F.lit(1), "1990-7-1", "365_day").alias("d")).first()
    assert (r.n, r.d) == (1, dt.date(1990, 7, 2))


def test_names_and_missing_beds(spark):
    assert spark.createDataFrame([("\t Big \t Ice ",)], "n string").select(clean_name(F.col("n"))).first()[0] == "Big Ice"
    r = fields.thickness_and_masks(spark.createDataFrame([(0.0, None)], "usurf double, topg double")).first()
    assert r.thk is None and r.ice_extent is None
    with pytest.raises(ValueError, match="absent"):
        fields.select_output_vars(spark.createDataFrame([(1, 1, 2.0)], "iy int, ix int, a double"), ["a", "absent"])


def test_rotated_weights_reproduce_linear_fields(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    w = grids.rotated_remap_weights(spark, root)
    source = grids.rotated_pole_coords(spark, root).select(F.col("iy").alias("src_iy"), F.col("ix").alias("src_ix"), "lon", "lat")
    target = grids.cell_centres_lonlat(spark, root).where("grid_id = 'fine_1000'").select(F.col("iy").alias("dst_iy"), F.col("ix").alias("dst_ix"), F.col("lon").alias("x"), F.col("lat").alias("y"))
    got = w.join(source, ["src_iy", "src_ix"]).groupBy("dst_iy", "dst_ix").agg(F.sum("w").alias("w"), F.sum(F.expr("w * lon")).alias("lon"), F.sum(F.expr("w * lat")).alias("lat"))
    off = got.join(target, ["dst_iy", "dst_ix"]).agg(F.count("*"), F.max(F.abs(F.col("w") - 1)), F.max(F.abs(F.col("lon") - F.col("x"))), F.max(F.abs(F.col("lat") - F.col("y")))).first()
    assert off[0] == 50_000 and off[1] < 1e-9 and off[2] < 1e-3 and off[3] < 1e-3


def test_gaps_fill_by_distance(spark, data_dir):
    out = forcing_remap.forcing_remap_gap_fill(spark, os.path.join(data_dir, "sf0.001"))
    n = out.groupBy("run_id", "month").agg(F.count("*").alias("n"), F.count("ice_surface_temp").alias("v")).select("n", "v").distinct().collect()
    assert [tuple(r) for r in n] == [(50_000, 50_000)]


def test_one_glacier_worked_out_by_hand(spark, scratch):
    # made up for this test: a square kilometre of ice that loses a metre a year, with 2007 not measured
    g = SRC_500
    west, south = g.x_edge + 10 * g.dx, g.y_edge + 10 * g.dy
    corners = [(0, west, south), (1, west + 1000, south), (2, west + 1000, south + 1000), (3, west, south + 1000)]
    lon, lat = ICECAP_LCC.inverse(F.col("x"), F.col("y"))
    ring = spark.createDataFrame(corners, "seq int, x double, y double")
    ring.select(F.lit(7).cast("long").alias("poly_id"), F.lit(0).alias("ring_id"), "seq", lon.alias("lon"), lat.alias("lat"), F.lit("Ice").alias("name")).write.parquet(f"{scratch}/glacier_outlines.parquet")
    years = [y for y in range(1998, 2011) if y != 2007]
    balance = [(f"{y % 100:02d}", s, iy, ix, b) for y in years for s, b in (("winter", 1.0), (" Summer", -2.0)) for iy in range(9, 13) for ix in range(9, 13)]
    spark.createDataFrame(balance, "year_code string, season string, iy int, ix int, b float").write.parquet(f"{scratch}/seasonal_balance.parquet")
    surface = {"topg": 0.0, "usurf_1986": 120.0, "usurf_1997": 100.0, "usurf_2004": 90.0, "usurf_2010": 87.0}
    heights = [(iy, ix, band, h) for iy in range(48, 62) for ix in range(48, 62) for band, h in surface.items()]
    spark.createDataFrame(heights, "iy int, ix int, band string, elev float").write.parquet(f"{scratch}/dem_cells.parquet")
    series = {r.year: r for r in glaciers.glacier_balance_series(spark, scratch).collect()}
    assert sorted(series) == years
    for n, y in enumerate(years, 1):
        r = series[y]
        assert (r.n_cells, r.winter, r.summer, r.annual) == (4, 910.0, -1820.0, -910.0)
        assert r.mass_gt == pytest.approx(-0.00091) and r.cumulative_gt == pytest.approx(-0.00091 * n)
    budget = {r.start_year: tuple(r)[3:] for r in glaciers.glacier_mass_budget(spark, scratch).collect()}
    assert budget == {1986: (100, -20.0, -18200.0, None, None), 1997: (100, -10.0, -9100.0, -6370.0, -2730.0), 2004: (100, -3.0, -2730.0, None, None)}


def test_glacier_jobs_agree_with_each_other(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    series = glaciers.glacier_balance_series(spark, root).collect()
    assert series
    for r in series:
        assert r.winter + r.summer == pytest.approx(r.annual) and r.mass_gt == pytest.approx(r.annual * r.n_cells * 250_000 / 1e12)
    for r in glaciers.glacier_mass_budget(spark, root).collect():
        assert r.geodetic == pytest.approx(910 * r.mean_dh) and r.n_cells > 0
    found = glaciers.glacier_inventory_check(spark, root).collect()
    assert len({r.poly_id for r in found}) == len(found) and all(r.in_outlines or r.in_inventory for r in found)
