"""Areas shared by cells and polygons, smooth gap filling, closing months and the tile store, against plain statements of each."""

import datetime as dt
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from nunatak.operators.coverage import covered_cells, outline_fractions
from nunatak.operators.fill import filled_outward, filled_smoothly
from nunatak.plans import forcing, regional_remap
from nunatak.sources import tile_store
from nunatak.sources.tables import read_table


def clipped(ring, ix, iy):
    """The part of a convex ring inside a cell, side by side."""
    for axis, at, keep in ((0, ix, 1), (0, ix + 1, -1), (1, iy, 1), (1, iy + 1, -1)):
        out = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            a, b = keep * (p[axis] - at), keep * (q[axis] - at)
            if a >= 0:
                out.append(p)
            if a * b < 0:
                out.append(tuple(p[k] + a / (a - b) * (q[k] - p[k]) for k in (0, 1)))
        ring = out
    return ring


def area_and_centroid(ring):
    cross = [p[0] * q[1] - q[0] * p[1] for p, q in zip(ring, ring[1:] + ring[:1])]
    area = sum(cross) / 2
    return area, *(sum((p[k] + q[k]) * c for p, q, c in zip(ring, ring[1:] + ring[:1], cross)) / (6 * area) if area else 0 for k in (0, 1))


def edge_rows(key, ring):
    return [(*key, *map(float, p), *map(float, q)) for p, q in zip(ring, ring[1:] + ring[:1])]


def test_covered_cells_equal_clipping(spark):
    r = random.Random(4)
    rings = {k: [(x + s * np.cos(a), y + s * np.sin(a)) for a in sorted(r.uniform(0, 2 * np.pi) for _ in range(5))] for k in range(12) for x, y, s in [(r.uniform(-1, 9), r.uniform(-1, 7), r.choice([0.2, 2, 6]))]}
    rings[12] = [(1, 1), (3, 1), (3, 2), (1, 2)]
    rows = [x for k, ring in rings.items() for x in edge_rows((k,), ring)]
    edges = spark.createDataFrame(rows, "k int, px double, py double, qx double, qy double").withColumn("sign", F.lit(-1.0))
    got = {(c.k, c.ix, c.iy): (c.area, c.cx, c.cy) for c in covered_cells(edges, ["k"], 8, 6).collect()}
    want = {(k, ix, iy): found for k, ring in rings.items() for ix in range(8) for iy in range(6) if (found := area_and_centroid(clipped(ring, ix, iy)))[0] > 1e-6}
    assert want.keys() <= got.keys() and all(v[0] < 1e-5 for c, v in got.items() if c not in want)
    for c, found in want.items():
        assert got[c][0] == pytest.approx(found[0], abs=1e-8) and (found[0] < 1e-3 or got[c][1:] == pytest.approx(found[1:], abs=1e-5))


def test_outline_with_a_hole(spark):
    outer, hole = [(50, 50), (250, 50), (250, 250), (50, 250)], [(120, 120), (180, 120), (180, 180), (120, 180)]
    for a, b in ((outer, hole), (outer[::-1], hole[::-1]), (outer + outer[:1], hole)):
        edges = spark.createDataFrame(edge_rows((1, 0), a) + edge_rows((1, 1), b), "poly_id long, ring_id int, px double, py double, qx double, qy double")
        got = {(c.ix, c.iy): round(c.area, 9) for c in outline_fractions(edges, 0.0, 100.0, 0.0, 100.0, 10, 10).collect()}
        assert got == {(x, y): (0.5 if x != 1 else 1) * (0.5 if y != 1 else 1) - 0.36 * (x == y == 1) for x in range(3) for y in range(3)}


def test_conservative_remap_of_the_rotated_grid(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    t, overlaps, centroids = regional_remap.stored_geometry(spark, root)
    read_table(spark, root, "grid_lines").write.parquet(f"{scratch}/grid_lines.parquet")
    # made up for this test: a temperature that rises evenly to the east and north
    cells = centroids.select(F.lit(1).cast("long").alias("run_id"), F.lit(2000).alias("year"), F.lit(1).alias("month"), F.col("src_iy").alias("iy"), F.col("src_ix").alias("ix"), F.lit(None).cast("double").alias("smb"), F.expr("200 + xs / 10 + ys / 4").alias("tas"), F.lit(910.0).alias("pr"), F.lit(1).alias("mask"))
    cells.write.parquet(f"{scratch}/regional_fields.parquet")
    first = {(r.iy, r.ix): r for r in regional_remap.regional_remap_conservative(spark, scratch).collect()}
    assert len(first) == t.nx * t.ny
    assert all(r.covered_fraction == pytest.approx(1) and r.precipitation == pytest.approx(1) and r.climatic_mass_balance == -200000 for r in first.values())
    for r in regional_remap.regional_remap_conservative2(spark, scratch).collect():
        assert r.ice_surface_temp == pytest.approx(200 + (r.ix + 0.5) / 10 + (r.iy + 0.5) / 4, abs=1e-6)
    # a source cell inside the grid gives all of its area away
    given = overlaps.groupBy("src_iy", "src_ix").agg(F.sum("w").alias("w"), F.min("dst_iy").alias("a"), F.max("dst_iy").alias("b"), F.min("dst_ix").alias("c"), F.max("dst_ix").alias("d"))
    inner = given.where(f"a > 0 and c > 0 and b < {t.ny - 1} and d < {t.nx - 1}")
    grids = regional_remap.region_grids(spark, root)
    edges = regional_remap.rotated_cell_edges(spark, grids["rot_005"], t)
    areas = edges.groupBy("src_iy", "src_ix").agg((F.sum(F.expr("px * qy - qx * py")) / 2).alias("area"))
    n, off = inner.join(areas, ["src_iy", "src_ix"]).agg(F.count("*"), F.max(F.abs(F.col("w") - F.col("area")))).first()
    assert n > 500 and off < 1e-6


def test_smooth_filling():
    iy, ix = np.indices((40, 30))
    plane = 3.0 * ix + 2 * iy + 100
    holed = np.where((iy > 5) & (iy < 33) & (ix > 3) & (ix < 26), np.nan, plane)
    assert np.allclose(filled_smoothly(holed), plane, rtol=1e-6)
    r = np.random.default_rng(2)
    for share in (0.5, 0.9, 0.995):
        field = np.where(r.random((12, 9)) < share, np.nan, r.uniform(1, 5, (12, 9)))
        field[0, 0] = 2.0
        a, b = np.eye(108), np.nan_to_num(field.ravel())
        for k in np.flatnonzero(np.isnan(field.ravel())):
            near = [m for m, inside in ((k - 9, k >= 9), (k + 9, k < 99), (k - 1, k % 9), (k + 1, k % 9 < 8)) if inside]
            a[k, near] = -1 / len(near)
        assert np.allclose(filled_smoothly(field).ravel(), np.linalg.solve(a, b), rtol=1e-5)
    assert np.isnan(filled_smoothly(np.full((3, 3), np.nan))).all() and (filled_smoothly(plane) == plane).all()


def test_filling_outward_equals_plain_sweeps():
    r = np.random.default_rng(1)
    for share in (0.3, 0.97, 1.0):
        field = np.where(r.random((15, 11)) < share, np.nan, r.random((15, 11)))
        want, sweep, step = field.copy(), np.where(np.isnan(field), -1, 0), 0
        while True:
            step, old = step + 1, want.copy()
            for y, x in zip(*np.nonzero(sweep < 0)):
                near = [old[a, b] for a, b in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)) if 0 <= a < 15 and 0 <= b < 11 and not np.isnan(old[a, b])]
                if near:
                    want[y, x], sweep[y, x] = sum(near) / len(near), step
            if (np.isnan(old) == np.isnan(want)).all():
                break
        got = filled_outward(field)
        assert np.allclose(got[0], want, equal_nan=True) and (got[1] == sweep).all()


def test_a_region_is_read_from_few_files(spark, data_dir, scratch):
    cells = forcing.daily_forcing_ingest(spark, os.path.join(data_dir, "sf0.01")).cache()
    tile_store.write_store(cells, f"{scratch}/store", file_rows=500)
    some = cells.orderBy("day", "iy", "ix").offset(3000).first()
    days, iy, ix = (some.day, some.day + dt.timedelta(400)), (some.iy - 10, some.iy + 10), (some.ix - 10, some.ix + 10)
    found = tile_store.read_store(spark, f"{scratch}/store", days, iy, ix)
    want = cells.where(F.col("day").between(*days) & F.col("iy").between(*iy) & F.col("ix").between(*ix))
    assert found.rows.count() == want.count() > 0 and found.rows.exceptAll(want.select(*found.rows.columns)).count() == 0
    assert found.files_stored > 40 and found.files_read < found.files_stored / 4
    assert tile_store.catalogue(spark, f"{scratch}/store").agg(F.sum("n_cell_days")).first()[0] == cells.count()
    assert tile_store.read_store(spark, f"{scratch}/store", (dt.date(1900, 1, 1),) * 2, iy, ix).rows.count() == 0


def test_conservative_remaps_deal_out_records_and_not_cells(spark, data_dir):
    for job in (regional_remap.regional_remap_conservative, regional_remap.regional_remap_conservative2):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(run_id" in line]
        assert len(shuffles) == 1 and "dst_iy" not in shuffles[0]
