"""The polar projection against published values, and the baseline against a plain loop over target cells."""

import math
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nunatak.functions.projection import NORTH_POLAR, PolarStereographic
from nunatak.plans.grids import rotated_index
from nunatak.plans.polar import _centres, _squares, baseline_means, polar_baseline

GRID = SimpleNamespace(nx=5, ny=4, x0=-0.1, dx=0.05, y0=0.0, dy=0.05, pole_lon=160.0, pole_lat=25.0)
MEANS = "run_id long, iy int, ix int, smb double, tas double, pr double"


def test_published_example():
    """Snyder's numerical example on the International ellipsoid, mirrored from the south to the north."""
    p = PolarStereographic(90.0, 100.0, 71.0, 71.0, 0.0, 0.0, a=6378388.0, inv_f=297.0)
    assert p.forward_py(-150.0, 75.0) == pytest.approx((1540033.6, 560526.4), abs=0.5)


def test_there_and_back_within_a_millimetre(spark):
    points = spark.createDataFrame([(x * 1e5 + 7.0, y * 1e5 - 3.0) for x in range(-30, 31, 5) for y in range(-35, 31, 5)], "x double, y double")
    back = points.select("x", "y", *[c.alias(n) for c, n in zip(NORTH_POLAR.inverse("x", "y"), ("lon", "lat"))])
    there = back.select("x", "y", *[c.alias(n) for c, n in zip(NORTH_POLAR.forward("lon", "lat"), ("px", "py"))])
    assert there.agg(F.max(F.hypot(F.col("px") - F.col("x"), F.col("py") - F.col("y")))).first()[0] < 1e-3


def test_baseline_equals_a_loop_over_all_cells_around(spark):
    grid = GRID
    cells = {(y, x): (float(10 * y + x) if x != 2 else None, 270.0 + y, None if y == 1 else 1.0 + x) for y in range(4) for x in range(5) if (y, x) not in ((0, 0), (3, 4), (2, 4), (3, 3))}
    means = spark.createDataFrame([(9, *k, *v) for k, v in cells.items()], MEANS)
    found = {(r.res, r.iy, r.ix): r[4:] for r in polar_baseline(means, grid, (3000, 900)).collect()}
    assert len(found) == polar_baseline(means, grid, (3000, 900)).count()
    xs, ys = zip(*[((ix + 0.5) * res, (iy + 0.5) * res) for res, iy, ix in found])
    around = [(res, iy, ix, (ix + 0.5) * res, (iy + 0.5) * res) for res in (3000, 900)
              for iy in range(int(min(ys) // res) - 8, int(max(ys) // res) + 9) for ix in range(int(min(xs) // res) - 8, int(max(xs) // res) + 9)]
    expected = {}
    for r in rotated_index(grid, NORTH_POLAR, spark.createDataFrame(around, "res int, iy int, ix int, x double, y double")).collect():
        i, j = math.floor(r.fx), math.floor(r.fy)
        if not (0 <= i < grid.nx - 1 and 0 <= j < grid.ny - 1):
            continue
        corners = [((1 - abs(r.fx - x)) * (1 - abs(r.fy - y)), cells.get((y, x))) for y in (j, j + 1) for x in (i, i + 1)]
        given = [(w, v) for w, v in corners if v]
        if given:
            mean = lambda k: (lambda s: sum(w * v for w, v in s) / sum(w for w, _ in s) if s else None)([(w, v[k]) for w, v in given if v[k] is not None])
            expected[r.res, r.iy, r.ix] = (-200000.0 if mean(0) is None else mean(0), mean(1), mean(2))
    assert len(expected) > 300 and set(found) == set(expected)
    for k, values in expected.items():
        assert found[k] == pytest.approx(values)


def test_baseline_is_the_first_year_and_a_month(spark):
    months = [(1, 2000 + (5 + k) // 12, (5 + k) % 12 + 1, 0, 0, float(k), 1.0 if k else None, None) for k in range(20)]
    rows = baseline_means(spark.createDataFrame(months, "run_id long, year int, month int, iy int, ix int, smb double, tas double, pr double")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 6.0, 1.0, None)]


def test_runs_share_their_target_cells(spark):
    """Runs have the values that each has alone, whatever cells the others deliver; the places of target cells are found once."""
    runs = {1: [(0, 0), (1, 1), (1, 2)], 2: [(1, 1), (1, 2), (3, 4)], 3: [(1, 1)], None: [(1, 2)], 4: [(None, 1), (1, None)]}
    rows = [(run, y, x, 10.0 * (run or 7) + x if x and x > 1 else None, 270.0 + (y or 0), float(run or 7)) for run, cells in runs.items() for y, x in cells]
    means = lambda *some: spark.createDataFrame([r for r in rows if r[0] in some], MEANS)
    found = lambda df: sorted(map(repr, polar_baseline(df, GRID, (3000,)).collect()))
    assert found(means(*runs)) == sorted(x for run in runs for x in found(means(run)))
    assert found(means(1)) and found(means(None)) and not found(means(4))
    twice = means(2).unionByName(means(2).withColumn("run_id", F.lit(5).cast("long")))
    assert _centres(_squares(twice), GRID, (3000,)).count() == _centres(_squares(means(2)), GRID, (3000,)).count() > 0


def test_generated_code_is_small_enough_to_be_compiled(spark, capsys):
    """The JVM only interprets methods of more than 8000 bytes, which takes many times as long for each target cell."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        polar_baseline(spark.createDataFrame([(1, 1, 1, 1.0, 2.0, 3.0)], MEANS), GRID).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_records_are_averaged_before_they_are_shuffled(spark, capsys):
    """However large the table is, its records do not go through a shuffle by run to find their first year."""
    months = spark.range(1000).selectExpr("id % 2 run_id", "2000 year", "1 month", "1 iy", "1 ix", "1D smb", "1D tas", "1D pr")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        baseline_means(months).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning(run_id") == 2 and "partial_avg" in plan
