"""Operators on small hand-made grids, sector tables, time axes and option sets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nunatak.functions.projection import ICECAP_LCC, geographic_to_rotated, rotated_to_geographic
from nunatak.functions.timefn import decode_365_day, encode_365_day, two_digit_year, utc_day
from nunatak.operators.dedup import first_by_position, latest_by_key
from nunatak.operators.ensemble import bootstrap_rows, latin_hypercube, parameter_sweep
from nunatak.operators.fill import fill_gaps, fill_gaps_tiled
from nunatak.operators.flux import rss, running_total, sum_by_group
from nunatak.operators.grid import grid_cells, grid_size_at, multi_resolution
from nunatak.operators.options import key_order, map_values, merge_layers, render_options
from nunatak.operators.polygon import outline_cells, ring_vertex_counts
from nunatak.operators.remap import apply_weights, bilinear_weights, conservative_weights, remap_conservative2
from nunatak.operators.rowindex import dense_index
from nunatak.plans.ensembles import normalize_run_id
from nunatak.sources.descriptors import GridSpec, parse_grid_descriptors, parse_option_overrides
from nunatak.sources.tables import SchemaMismatch, validate_schema


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# ----------------------------------------------------------------------------- grids
def test_grid_cells_enumerates_every_index(spark):
    assert rows(grid_cells(spark, 3, 2), "iy", "ix") == [(j, i) for j in range(2) for i in range(3)]


def test_grid_size_formula():
    assert grid_size_at(1201, 801, 500, 1000) == (600, 400)
    assert grid_size_at(1201, 801, 500, 4000) == (150, 100)


def test_block_average_skips_nodata_and_identity_at_factor_one(spark):
    vals = [(iy, ix, float(iy * 4 + ix)) for iy in range(4) for ix in range(4)]
    vals[5] = (1, 1, None)  # one nodata cell
    df = spark.createDataFrame(vals, "iy int, ix int, v double")
    out = multi_resolution(df, 100, [100, 200], [], {"v": F.avg("v"), "n": F.count("v")})
    got = {(r.res, r.by, r.bx): (r.v, r.n) for r in out.collect()}
    assert got[(200, 0, 0)] == pytest.approx(((0 + 1 + 4) / 3, 3))
    assert got[(200, 1, 1)] == (pytest.approx((10 + 11 + 14 + 15) / 4), 4)
    ident = {(by, bx): v for (res, by, bx), (v, n) in got.items() if res == 100}
    assert ident[(2, 3)] == 11.0 and ident[(1, 1)] is None


# ----------------------------------------------------------------------------- remap
def test_bilinear_reproduces_a_linear_field(spark):
    src = GridSpec("s", None, 6, 5, 0.0, 10.0, 0.0, 10.0)
    dst = GridSpec("d", None, 12, 9, 2.5, 4.0, 3.0, 4.5)
    field = spark.createDataFrame(
        [(j, i, 2.0 * (10.0 * i) + 3.0 * (10.0 * j)) for j in range(5) for i in range(6)], "iy int, ix int, v double"
    ).withColumn("k", F.lit(1))
    w = bilinear_weights(grid_cells(spark, dst.nx, dst.ny), src, dst)
    sums = {(r.dst_iy, r.dst_ix): 0.0 for r in w.select("dst_iy", "dst_ix").distinct().collect()}
    for r in w.collect():
        sums[(r.dst_iy, r.dst_ix)] += r.w
    assert all(abs(s - 1) < 1e-12 for s in sums.values())
    out = apply_weights(field, w, ["v"], ["k"]).collect()
    assert out
    for r in out:
        x, y = dst.x0 + r.ix * dst.dx, dst.y0 + r.iy * dst.dy
        assert r.v == pytest.approx(2 * x + 3 * y, abs=1e-9)


def test_conservative_one_axis_worked_values(spark):
    # sources 1, 2, 3 of width 1 averaged to targets of width 1.5
    src = GridSpec("s", None, 3, 1, 0.5, 1.0, 0.5, 1.0)
    dst = GridSpec("d", None, 2, 1, 0.75, 1.5, 0.5, 1.0)
    field = spark.createDataFrame([(0, i, float(i + 1)) for i in range(3)], "iy int, ix int, v double").withColumn("k", F.lit(1))
    w = conservative_weights(grid_cells(spark, 2, 1), src, dst).drop("ox", "oy")
    out = {r.ix: r.v for r in apply_weights(field, w, ["v"], ["k"]).collect()}
    assert out[0] == pytest.approx(4 / 3) and out[1] == pytest.approx(8 / 3)
    # the area integral is kept
    assert sum(out.values()) * 1.5 == pytest.approx(6.0)


def test_conservative2_exact_for_linear_field_inside(spark):
    src = GridSpec("s", None, 8, 8, 5.0, 10.0, 5.0, 10.0)
    dst = GridSpec("d", None, 10, 10, 18.0, 4.0, 18.0, 4.0)
    field = spark.createDataFrame(
        [(j, i, 2.0 * (5 + 10.0 * i) + 3.0 * (5 + 10.0 * j)) for j in range(8) for i in range(8)], "iy int, ix int, v double"
    ).withColumn("k", F.lit(1))
    w = conservative_weights(grid_cells(spark, dst.nx, dst.ny), src, dst)
    out = remap_conservative2(field, w, ["v"], ["k"], src).collect()
    for r in out:
        x, y = dst.x0 + r.ix * dst.dx, dst.y0 + r.iy * dst.dy
        assert r.v == pytest.approx(2 * x + 3 * y, abs=1e-9)


# --------------------------------------------------------------------------- polygon
def test_point_in_concave_ring_with_hole(spark):
    lcc = ICECAP_LCC

    def lonlat(x, y):
        # invert numerically through the Column implementation
        df = spark.createDataFrame([(float(x), float(y))], "x double, y double")
        lo, la = lcc.inverse(F.col("x"), F.col("y"))
        r = df.select(lo, la).first()
        return r[0], r[1]

    # a U shape (notch open to the north) with a square hole in its left arm; metres
    outer = [(0, 0), (300, 0), (300, 300), (200, 300), (200, 100), (100, 100), (100, 300), (0, 300)]
    hole = [(20, 150), (20, 250), (80, 250), (80, 150)]
    base_x, base_y = 450000.0, 450000.0
    verts = []
    for ring_id, ring in enumerate([outer, hole]):
        for seq, (x, y) in enumerate(ring):
            lo, la = lonlat(base_x + x + 0.37, base_y + y + 0.61)
            verts.append((7, ring_id, seq, lo, la))
    df = spark.createDataFrame(verts, "poly_id bigint, ring_id int, seq int, lon double, lat double")
    got = set((r.iy, r.ix) for r in outline_cells(df, lcc, base_y + 5, 10.0, base_x + 5, 10.0).collect())

    def inside(x, y):
        in_outer = 0 <= x <= 300 and 0 <= y <= 300 and not (100 < x < 200 and y > 100)
        in_hole = 20 <= x <= 80 and 150 <= y <= 250
        return in_outer and not in_hole

    want = {(j, i) for j in range(-2, 33) for i in range(-2, 33) if inside(5 + 10 * i, 5 + 10 * j)}
    assert got == want


# ---------------------------------------------------------------------------- projection
def test_projection_origin_and_round_trip(spark):
    assert ICECAP_LCC.forward_py(-19.0, 65.0) == pytest.approx((500000.0, 500000.0), abs=1e-6)
    pts = [(-26.0 + 1.7 * k, 62.0 + 0.55 * k) for k in range(11)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = ICECAP_LCC.forward(F.col("lon"), F.col("lat"))
    df = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lo, la = ICECAP_LCC.inverse(F.col("x"), F.col("y"))
    df = df.select("*", lo.alias("lon2"), la.alias("lat2"))
    x2, y2 = ICECAP_LCC.forward(F.col("lon2"), F.col("lat2"))
    for r in df.select("lon", "lat", "lon2", "lat2", "x", "y", x2.alias("x2"), y2.alias("y2")).collect():
        assert abs(r.x2 - r.x) < 1e-3 and abs(r.y2 - r.y) < 1e-3
        assert r.lon2 == pytest.approx(r.lon, abs=1e-8) and r.lat2 == pytest.approx(r.lat, abs=1e-8)


def test_rotated_pole_is_an_inverse_pair(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, -5.0), (-15.5, -13.0)], "rl double, rp double")
    lon, lat = rotated_to_geographic(F.col("rl"), F.col("rp"), -200.0, 18.0)
    df = df.select("rl", "rp", lon.alias("lon"), lat.alias("lat"))
    r0 = df.first()
    assert (r0.lon, r0.lat) == (pytest.approx(-20.0), pytest.approx(72.0))
    rl, rp = geographic_to_rotated(F.col("lon"), F.col("lat"), -200.0, 18.0)
    for r in df.select("rl", "rp", rl.alias("rl2"), rp.alias("rp2")).collect():
        assert r.rl2 == pytest.approx(r.rl, abs=1e-9) and r.rp2 == pytest.approx(r.rp, abs=1e-9)


# ------------------------------------------------------------------------------ time
def test_365_day_calendar_round_trip_and_leap_day(spark):
    days = [dt.date(1979, 12, 31) + dt.timedelta(days=k) for k in range(0, 7 * 366, 3)] + [dt.date(1984, 2, 29), dt.date(1980, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    out = df.select("day", encode_365_day("day").alias("n")).select("day", "n", decode_365_day("n").alias("back")).collect()
    for r in out:
        if r.day.month == 2 and r.day.day == 29:
            assert r.n is None and r.back is None
        else:
            assert r.back == r.day
    assert {r.day: r.n for r in out}[dt.date(1980, 12, 31)] == 364


def test_utc_day_ignores_session_time_zone(spark):
    prev = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_micros(86400000000 * 3 + 1) AS t")
        assert df.select(utc_day("t")).first()[0] == dt.date(1970, 1, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_two_digit_years(spark):
    df = spark.createDataFrame([("97",), ("14",), ("50",), (" 51",)], "c string")
    assert [r[0] for r in df.select(two_digit_year("c")).collect()] == [1997, 2014, 2050, 1951]


# ------------------------------------------------------------------------------ flux
def test_rss_and_group_sums(spark):
    df = spark.createDataFrame([(1.1, 10.0, 3.0), (1.2, 20.0, 4.0), (2.0, 5.0, 5.0)], "sector double, val double, sigma double")
    g = sum_by_group(df.withColumn("grp", F.floor("sector").cast("int")), ["grp"])
    got = {r.grp: (r.val, r.sigma, r.n_lines) for r in g.collect()}
    assert got == {1: (30.0, 5.0, 2), 2: (5.0, 5.0, 1)}
    assert spark.createDataFrame([(3.0,), (4.0,)], "s double").select(rss("s")).first()[0] == 5.0


def test_running_total_over_all_rows_matches_a_plain_loop(spark):
    # odd rows: nulls at the start, in the middle and at the end of the order
    vals = [None if k % 7 in (0, 3) else float(k % 11) - 4.0 for k in range(500)]
    df = spark.createDataFrame([(k, v) for k, v in enumerate(vals)], "year int, val double")
    got = {r.year: r.cum_val for r in running_total(df.repartition(5), None, ["year"], ["val"]).collect()}
    acc, want = 0.0, {}
    for k, v in enumerate(vals):
        acc += v or 0.0
        want[k] = None if v is None else acc
    assert got == want


def test_running_total_keeps_missing_and_continues(spark):
    df = spark.createDataFrame([(1, 2000, 1.0), (1, 2001, None), (1, 2002, 2.0), (2, 2000, 5.0)], "g int, year int, val double")
    out = {(r.g, r.year): r.cum_val for r in running_total(df, ["g"], ["year"], ["val"]).collect()}
    assert out == {(1, 2000): 1.0, (1, 2001): None, (1, 2002): 3.0, (2, 2000): 5.0}


# ---------------------------------------------------------------------------- options
def test_merge_layers_later_wins_first_order_kept(spark):
    df = spark.createDataFrame(
        [("r", 0, 0, "a", "1"), ("r", 0, 1, "c", "3"), ("r", 1, 2, "a", "2"), ("r", 1, 3, "b", "9")],
        "run_id string, layer int, pos int, opt_key string, opt_value string",
    )
    m = merge_layers(df)
    assert render_options(m).first().args == "-a 2 -c 3 -b 9"
    assert key_order(df).first().keys == ["a", "c", "b"]


def test_map_values_defaults_to_input(spark):
    df = spark.createDataFrame([("x",), ("y",)], "v string")
    assert [r[0] for r in df.select(map_values("v", {"x": "X"})).collect()] == ["X", "y"]


def test_run_id_normalisation(spark):
    df = spark.createDataFrame([(" 123 ",), ("123.0",), ("CTRL",), ("1.50",), ("exp_7",)], "id string")
    assert [r[0] for r in df.select(normalize_run_id("id")).collect()] == ["123", "123", "CTRL", "1.50", "exp_7"]


# --------------------------------------------------------------------------- ensembles
def test_latin_hypercube_hits_each_stratum_once(spark):
    n = 50
    long = latin_hypercube(spark, ["p", "q", "r"], n, seed=3).collect()
    for p in "pqr":
        strata = sorted(int(r.u * n) for r in long if r.param == p)
        assert strata == list(range(n))
    assert sorted({r.id for r in long}) == list(range(n))


def test_bootstrap_copies_whole_rows(spark):
    table = spark.createDataFrame([(k * 3, float(k)) for k in range(40)], "sample_id bigint, v double")
    out = bootstrap_rows(spark, table, 25, "sample_id", seed=5).collect()
    assert sorted(r.id for r in out) == list(range(25))
    assert all(r.v * 3 == r.sample_id for r in out)


def test_dense_index_is_a_permutation(spark):
    df = spark.range(0, 1000, 7).withColumnRenamed("id", "k")
    got = sorted((r.k, r.row_index) for r in dense_index(df, "k", partitions=5).collect())
    assert [i for _, i in got] == list(range(len(got)))


def test_dense_index_follows_key_order_over_many_partitions(spark):
    # enough rows for adaptive execution to coalesce the range partitions
    df = spark.range(0, 60000, 3).select((F.col("id") * -1).alias("k"), F.col("id").alias("v"))
    got = sorted((r.k, r.row_index) for r in dense_index(df, "k", partitions=37).collect())
    assert [i for _, i in got] == list(range(20000))


@pytest.mark.parametrize("per_group", [7, 200_000])
def test_latin_hypercube_strata_with_several_ranking_groups(spark, monkeypatch, per_group):
    import nunatak.operators.ensemble as ensemble

    monkeypatch.setattr(ensemble, "LHS_ROWS_PER_GROUP", per_group)
    n = 400
    long = ensemble.latin_hypercube(spark, ["p", "q"], n, seed=11).collect()
    for p in "pq":
        assert sorted(int(r.u * n) for r in long if r.param == p) == list(range(n))
    again = ensemble.latin_hypercube(spark, ["p", "q"], n, seed=11).collect()
    assert sorted(map(tuple, long)) == sorted(map(tuple, again))


def test_parameter_sweep_order():
    from nunatak.session import local_session

    s = local_session()
    out = parameter_sweep(s, {"sia_e": [1.0, 3.0], "ppq": [0.5], "tefo": [0.02], "phi": [20, 30, 40]}).orderBy("id").collect()
    assert len(out) == 6
    assert [tuple(r) for r in out] == [(3 * i + j, a, 0.5, 0.02, phi) for i, a in enumerate((1.0, 3.0)) for j, phi in enumerate((20.0, 30.0, 40.0))]


# ------------------------------------------------------------------------ de-duplication
def test_latest_by_key_ties_to_greatest_file(spark):
    df = spark.createDataFrame(
        [(1, 5, "a", 1.0), (1, 5, "b", 2.0), (1, 4, "z", 3.0), (2, 1, "a", 4.0)], "k int, ts int, f string, v double"
    )
    assert rows(latest_by_key(df, ["k"], ["ts", "f"], ["v"]), "k", "v") == [(1, 2.0), (2, 4.0)]
    assert rows(first_by_position(df, ["k"], "ts"), "k", "ts") == [(1, 4), (2, 1)]


# --------------------------------------------------------------------------- gap fill
def test_gap_fill_two_sweeps(spark):
    # 1 x 4 strip: observed, missing, missing, observed
    df = spark.createDataFrame([(0, 0, 1.0), (0, 1, None), (0, 2, None), (0, 3, 4.0), (5, 5, None)], "iy int, ix int, v double")
    out = {(r.iy, r.ix): (r.v, r.filled) for r in fill_gaps(df, "v", 2).collect()}
    # sweep 1: (0,1)=1, (0,2)=4; sweep 2: (0,1)=mean(1,4)=2.5, (0,2)=mean(1,4)=2.5
    assert out[(0, 1)] == (2.5, True) and out[(0, 2)] == (2.5, True)
    assert out[(0, 0)] == (1.0, False) and out[(5, 5)] == (None, True)


def test_gap_fill_keeps_groups_apart(spark):
    # the same strip in two years: year 1 has a value at (0,0), year 2 only at (0,3);
    # a null observed row and a lone missing cell are the odd rows
    data = [(1, 0, 0, 1.0), (1, 0, 1, None), (1, 0, 2, None), (2, 0, 0, None), (2, 0, 1, None), (2, 0, 3, 8.0), (2, 7, 7, None)]
    df = spark.createDataFrame(data, "year int, iy int, ix int, v double")
    out = {(r.year, r.iy, r.ix): (r.v, r.filled) for r in fill_gaps(df, "v", 3, groups=["year"]).collect()}
    # year 1: sweep 1 (0,1)=1; sweep 2 (0,2)=1, (0,1)=mean(1, None)=1; sweep 3 stays 1
    assert out[(1, 0, 1)] == (1.0, True) and out[(1, 0, 2)] == (1.0, True)
    # year 2: (0,3) is not an edge neighbour of (0,1) and there is no (0,2): (0,0), (0,1) stay null
    assert out[(2, 0, 0)] == (None, True) and out[(2, 0, 1)] == (None, True)
    assert out[(2, 0, 3)] == (8.0, False) and out[(2, 7, 7)] == (None, True)
    assert len(out) == len(data)


@pytest.mark.parametrize("tile", [3, 7, 24, 64])
def test_tiled_gap_fill_equals_sweeps_over_the_whole_field(spark, tile):
    import random

    rng = random.Random(5)
    rows = []
    for year in (1, 2):
        for iy in range(-3, 25):
            for ix in range(30):
                if rng.random() < 0.15:
                    continue  # absent cell: not part of the field
                rows.append((year, iy, ix, None if rng.random() < 0.5 else rng.uniform(-5, 5)))
    df = spark.createDataFrame(rows, "year int, iy int, ix int, v double")
    want = {(r.year, r.iy, r.ix): (r.v, r.filled) for r in fill_gaps(df, "v", 6, groups=["year"]).collect()}
    got = {(r.year, r.iy, r.ix): (r.v, r.filled) for r in fill_gaps_tiled(df, "v", 6, groups=["year"], tile=tile).collect()}
    assert got.keys() == want.keys()
    for k, (v, filled) in want.items():
        assert got[k][1] == filled and (got[k][0] is None) == (v is None)
        assert v is None or abs(got[k][0] - v) <= 1e-9


def test_ring_vertex_counts_drop_doubles_and_closing_copies(spark):
    a, b, c = (0.0, 0.0), (1.0, 0.0), (1.0, 1.0)
    rings = {
        (1, 0): [a, b, c],  # open ring
        (1, 1): [a, b, c, a],  # closed by a copy of the first vertex
        (2, 0): [a, b, a, a],  # doubled closing copy
        (3, 0): [a, a],  # one point, doubled
        (4, 0): [a, b, b, c, c, c, b],  # doubles inside; the end differs from the start
    }
    rows = [(p, r, 10 * k, x, y) for (p, r), pts in rings.items() for k, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "poly_id bigint, ring_id int, seq int, lon double, lat double")
    got = {(r.poly_id, r.ring_id): r.n for r in ring_vertex_counts(df).collect()}
    assert got == {(1, 0): 3, (1, 1): 3, (2, 0): 2, (3, 0): 1, (4, 0): 4}


# ------------------------------------------------------------------------ descriptors
def test_descriptor_parse_quotes_comments_and_stray_comma(spark):
    lines = [
        ("g", 0, "# grid g"), ("g", 1, "gridtype  = projection"), ("g", 2, "xsize = 3"), ("g", 3, "ysize = 2"),
        ("g", 4, "xfirst = 10."), ("g", 5, "xinc = 5"), ("g", 6, "yfirst = 300000,"), ("g", 7, "yinc = 5"),
        ("g", 8, 'grid_mapping_name = "lambert_conformal_conic"'), ("g", 9, "standard_parallel = 64.25, 65.75"), ("g", 10, "   "),
    ]
    df = spark.createDataFrame(lines, "grid_id string, line_no int, line string")
    r = parse_grid_descriptors(df).first()
    assert (r.gridtype, r.nx, r.ny, r.x0, r.y0, r.standard_parallels) == ("projection", 3, 2, 10.0, 300000.0, [64.25, 65.75])


def test_option_override_lines(spark):
    df = spark.createDataFrame([('  pism_overrides:stress_balance.model = "ssa+sia";',), ("  pism_overrides:a.b = 3;",), ("// note",)], "value string")
    assert rows(parse_option_overrides(df), "key", "value") == [("a.b", "3"), ("stress_balance.model", "ssa+sia")]


def test_schema_check_rejects_wrong_type(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1,)], "opt_key int")
    with pytest.raises(SchemaMismatch):
        validate_schema(df, T.StructType([T.StructField("opt_key", T.StringType())]))
    with pytest.raises(SchemaMismatch):
        validate_schema(df, T.StructType([T.StructField("other", T.StringType())]))
