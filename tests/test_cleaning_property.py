"""Clean daily cells and their monthly statistics against a plain-Python statement of
the rules, on random deliveries with repeats, re-deliveries, ties and every missing
encoding (the records are made up for the test)."""

import datetime as dt
import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nunatak.plans import forcing

EPOCH = dt.datetime(1980, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "run_id bigint, time timestamp, iy int, ix int, tas double, gld double, src_file string, ingest_ts timestamp"

tas_values = st.one_of(
    st.none(), st.just(float("nan")), st.just(1e20), st.floats(min_value=230.0, max_value=290.0, allow_nan=False)
)
gld_values = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-50.0, max_value=50.0, allow_nan=False))
record = st.tuples(
    st.integers(1, 2),  # run
    st.sampled_from([0, 3, 30, 31, 59]),  # day offset: few days, so keys collide, across month ends
    st.sampled_from([0, 12]),  # hour
    st.integers(0, 1),  # iy
    st.just(0),  # ix
    tas_values,
    gld_values,
    st.sampled_from(["a.nc", "b.nc", "/archive/deep/path/b_rev2.nc"]),
    st.integers(0, 3),  # ingest day
)


def to_rows(recs):
    rows = []
    for run, d, h, iy, ix, tas, gld, src, ing in recs:
        t = EPOCH + dt.timedelta(days=d, hours=h)
        rows.append((run, t, iy, ix, tas, gld, src, EPOCH + dt.timedelta(days=100 + ing)))
    return rows


def sort_key(v):
    # ascending order of a value as Spark compares it: null first, NaN last
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def brute_clean(rows):
    best = {}
    for run, t, iy, ix, tas, gld, src, ing in rows:
        key = (run, t.date(), iy, ix)
        rank = (ing, src, sort_key(tas), sort_key(gld))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, tas, gld)
    out = {}
    for key, (_, tas, gld) in best.items():
        t = 273.15 if tas is None or math.isnan(tas) or tas >= 1e19 else tas
        g = 0.0 if gld is None or math.isnan(gld) else gld
        out[key] = (t, g)
    return out


def brute_monthly(clean):
    acc = defaultdict(lambda: [0.0, 0.0, 0])
    for (run, day, iy, ix), (t, g) in clean.items():
        a = acc[(run, day.replace(day=1), iy, ix)]
        a[0] += g
        a[1] += t
        a[2] += 1
    return {k: (s, ts / n, n) for k, (s, ts, n) in acc.items()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=40).flatmap(lambda rs: st.lists(st.sampled_from(rs), max_size=10).map(lambda extra: rs + extra)))
def test_clean_cells_and_monthly_sums_match_the_rules(spark, recs):
    rows = to_rows(recs)
    raw = spark.createDataFrame(rows, SCHEMA)
    clean = forcing.clean_daily_cells(raw)
    got = {
        (r.run_id, r.day, r.iy, r.ix): (r.ice_surface_temp, r.climatic_mass_balance)
        for r in clean.collect()
    }
    want = brute_clean(rows)
    assert got.keys() == want.keys()
    for k, (t, g) in want.items():
        assert math.isclose(got[k][0], t, rel_tol=0, abs_tol=1e-9) and math.isclose(got[k][1], g, rel_tol=0, abs_tol=1e-9)
    monthly = {
        (r.run_id, r.month, r.iy, r.ix): (r.climatic_mass_balance, r.ice_surface_temp, r.n_days)
        for r in forcing.monthly_stats(clean).collect()
    }
    expected = brute_monthly(want)
    assert monthly.keys() == expected.keys()
    for k, (g, t, n) in expected.items():
        assert monthly[k][2] == n
        assert math.isclose(monthly[k][0], g, abs_tol=1e-9) and math.isclose(monthly[k][1], t, abs_tol=1e-9)
