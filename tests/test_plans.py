"""Physical plans of every job: no pairwise joins and no row-at-a-time Python."""

import os

import pytest

from nunatak.jobs import JOBS

# cartesian products and nested-loop joins pair every row with every row; BatchEvalPython
# is a row-at-a-time Python UDF (Arrow-batched pandas functions are allowed)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_join_or_row_python(spark, data_dir, name):
    df = JOBS[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_hot_cell_copies_collapse_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from nunatak.plans import forcing

    # made-up deliveries: cell (0, 0) of run 1 carries a third of all rows as repeated
    # copies and re-deliveries of the same two days; the other cells hold one row a day
    t0 = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    ing = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0 + dt.timedelta(days=d), 1, x, 270.0 + d, 1.0, "a.nc", ing) for d in range(20) for x in range(10)]
    hot = [(1, t0 + dt.timedelta(days=k % 2), 0, 0, 260.0 + k % 3, float(k % 5), f"f{k % 4}.nc", ing + dt.timedelta(hours=k % 7))
           for k in range(100)]
    raw = spark.createDataFrame(rows + hot, "run_id bigint, time timestamp, iy int, ix int, tas double, gld double, "
                                "src_file string, ingest_ts timestamp")
    monthly = forcing.monthly_stats(forcing.clean_daily_cells(raw))
    plan = monthly._jdf.queryExecution().executedPlan().toString()
    # partial aggregates (map side) precede the exchanges of both aggregations
    assert "partial_max" in plan and "partial_sum" in plan
    hot_month = monthly.where((F.col("iy") == 0) & (F.col("ix") == 0)).collect()
    assert len(hot_month) == 1 and hot_month[0].n_days == 2
    # per day the latest ingest_ts wins (k % 7 == 6), ties to the greatest src_file
    want = {}
    for k in range(100):
        key = k % 2
        rank = (k % 7, f"f{k % 4}.nc", 260.0 + k % 3, float(k % 5))
        want[key] = max(want.get(key, rank), rank)
    assert hot_month[0].climatic_mass_balance == sum(r[3] for r in want.values())
