"""Field operators, filters, joins and set operations; random jobs by their laws."""

import os

from pyspark.sql import functions as F

from nunatak.functions.naming import experiment_name, output_file, prefixed, run_id_text, strip_extension
from nunatak.operators import cellsets, fields
from nunatak.operators.options import distinct_in_order, preset_lookup
from nunatak.operators.timeaxis import month_sum, shift_time, tile_climatology, year_mean
from nunatak.plans import ensembles
from nunatak.sources.tables import read_table


def test_thickness_and_masks_on_small_raster(spark):
    df = spark.createDataFrame(
        [(0, 0, 100.0, 50.0), (0, 1, 10.0, 20.0), (1, 0, -5.0, -50.0), (1, 1, 5000.0, 500.0), (2, 2, None, 1.0)],
        "iy int, ix int, usurf double, topg double",
    )
    out = {(r.iy, r.ix): (r.usurf, r.thk, r.ice_extent, r.ftt_mask) for r in fields.thickness_and_masks(df, max_thk=4000).collect()}
    assert out[(0, 0)] == (100.0, 50.0, 1.0, 1)
    assert out[(0, 1)] == (10.0, 0.0, 0.0, 1)
    assert out[(1, 0)] == (-5.0, 0.0, 0.0, 1)
    assert out[(1, 1)] == (0.0, 0.0, 0.0, 1)
    assert out[(2, 2)][1] is None


def test_where_set_reads_values_before_the_statement(spark):
    df = spark.createDataFrame([(5.0, 1.0)], "a double, b double")
    r = fields.where_set(df, F.col("a") > 4, {"a": 0.0, "b": F.col("a") * 2}).first()
    assert (r.a, r.b) == (0.0, 10.0)


def test_scale_vars_leaves_keys(spark):
    df = spark.createDataFrame([(1, 2, 28880.0)], "iy int, ix int, v double")
    r = fields.scale_vars(df, 31556926.0, 28880.0).first()
    assert (r.iy, r.ix, r.v) == (1, 2, 31556926.0)


def test_select_output_vars_by_name_or_text(spark):
    df = spark.createDataFrame([(0, 0, 1.0, 2.0, 3.0)], "iy int, ix int, thk double, topg double, other double")
    assert fields.select_output_vars(df, "basic").columns == ["iy", "ix", "thk", "topg"]
    assert fields.select_output_vars(df, "thk, other").columns == ["iy", "ix", "thk", "other"]
    assert len(fields.OUTPUT_VARIABLES["basic"]) == 13 and len(fields.OUTPUT_VARIABLES["pdd"]) == 20


def test_filters(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", 5.0, 5.0), (None, 9.0, 9.0)], "c string, x double, y double")
    ok, bad = fields.filter_accepted(df, "c", ["a", "b"])
    assert ok.count() == 2 and bad.count() == 1
    assert fields.clip_bbox(df, 0, 0, 5, 5).count() == 2


def test_cell_joins_and_sets(spark):
    a = spark.createDataFrame([(0, 0, 1.0), (0, 1, None)], "iy int, ix int, v double")
    b = spark.createDataFrame([(0, 0, 2.0), (0, 1, 3.0), (1, 1, 4.0)], "iy int, ix int, v double")
    s = {(r.iy, r.ix): r.v for r in cellsets.add_fields(a, b, ["iy", "ix"], "v").collect()}
    assert s == {(0, 0): 3.0, (0, 1): None}
    m = cellsets.merge_vars([a.withColumnRenamed("v", "p"), b.withColumnRenamed("v", "q")], ["iy", "ix"])
    assert m.count() == 3
    z = cellsets.zip_rows(spark.createDataFrame([(3,), (1,)], "k int"), spark.createDataFrame([("x",), ("y",)], "s string"), "k", "s")
    assert sorted(tuple(r) for r in z.collect()) == [(1, "x"), (3, "y")]
    d = cellsets.duplicate_keys(spark.createDataFrame([("p",), ("q",)], "n string"), spark.createDataFrame([("q",), ("r",)], "n string"), "n")
    assert [r.n for r in d.collect()] == ["q"]


def test_small_set_operations(spark):
    a, b = (spark.createDataFrame([(x,) for x in xs], "n string") for xs in (["p", "q", "q"], ["q", "r", None]))
    assert sorted(str(r.n) for r in cellsets.union_keys(a, b, "n").collect()) == ["None", "p", "q", "r"]
    assert [r.n for r in cellsets.sort_keys(b, "n").collect()] == [None, "q", "r"]
    assert cellsets.merge_time([a, b]).count() == 6
    assert {(r.n, r[1]) for r in cellsets.record_count(a.withColumnRenamed("n", "k"), ["k"]).toDF("n", "c").collect()} == {("p", 1), ("q", 2)}
    maps = spark.createDataFrame([({"b": 1, "a": 2},), ({"c": 3, "a": 4},), (None,)], "m map<string,int>")
    assert [r.key for r in cellsets.distinct_map_keys(maps, "m").collect()] == ["a", "b", "c"]


def test_stack_by_position(spark):
    fields_df = spark.createDataFrame([("f_b.nc", 0, 2.0), ("f_a.nc", 0, 1.0)], "src string, iy int, v double")
    times = spark.createDataFrame([("1997-01-01",), ("1998-01-01",)], "time string")
    out = {r.time: r.v for r in cellsets.stack_by_position(fields_df, "src", times).collect()}
    assert out == {"1997-01-01": 1.0, "1998-01-01": 2.0}


def test_distinct_in_order_and_preset_lookup(spark):
    df = spark.createDataFrame([("b", 0), ("a", 1), ("b", 2), ("c", 3)], "k string, pos int")
    assert [r.k for r in distinct_in_order(df, "k", "pos").collect()] == ["b", "a", "c"]
    choices = spark.createDataFrame([("r1", "ocean", "const"), ("r2", "ocean", "warm")], "run_id string, kind string, choice string")
    presets = spark.createDataFrame([("ocean", "const", 0, "ocean", "constant")], "kind string, choice string, pos int, opt_key string, opt_value string")
    opts, unknown = preset_lookup(choices, presets)
    assert [r.run_id for r in opts.collect()] == ["r1"] and [r.choice for r in unknown.collect()] == ["warm"]


def test_month_and_year_stats_around_leap_day(spark):
    import datetime as dt

    days = [dt.date(2000, 2, 27) + dt.timedelta(days=k) for k in range(5)] + [dt.date(2000, 12, 31), dt.date(2001, 1, 1)]
    df = spark.createDataFrame([(1, d, 0, 0, float(k)) for k, d in enumerate(days)], "run_id int, day date, iy int, ix int, v double")
    ms = {r.month: (r.v, r.n_days) for r in month_sum(df, ["v"], ["run_id", "iy", "ix"]).collect()}
    assert ms[dt.date(2000, 2, 1)] == (0.0 + 1 + 2, 3) and ms[dt.date(2000, 3, 1)] == (3.0 + 4, 2)
    ym = {r.year: r.v for r in year_mean(df, ["v"], ["run_id", "iy", "ix"]).collect()}
    assert ym[2001] == 6.0 and ym[2000] == (0 + 1 + 2 + 3 + 4 + 5) / 6
    shifted = shift_time(df, "day", -1).where(F.col("v") == 6.0).first().day
    assert shifted == dt.date(2000, 12, 31)


def test_tile_climatology_covers_every_month(spark):
    clim = spark.createDataFrame([(1, m, 0, 0, float(m)) for m in range(1, 13)], "run_id int, month_of_year int, iy int, ix int, v double")
    out = tile_climatology(clim, "2008-01-01", "2010-01-01", ["v"], ["run_id", "iy", "ix"]).collect()
    assert len(out) == 24 and all(r.v == r.month.month for r in out)


def test_naming(spark):
    df = spark.createDataFrame([("12.0", "a.nc")], "id string, f string")
    r = df.select(
        run_id_text("id").alias("id"), strip_extension("f").alias("s"), prefixed("ex_", F.col("f"), "out").alias("p"),
        output_file("IceCap", 1000, experiment_name({"id": run_id_text("id")})).alias("o"),
    ).first()
    assert (r.id, r.s, r.p, r.o) == ("12", "a", "out/ex_a.nc", "icecap_g1000m_id_12.nc")


def test_latin_hypercube_job_laws(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    n = 10
    df = ensembles.latin_hypercube_draw(spark, root, n=n).collect()
    uniform, defaults = ensembles.param_set(read_table(spark, root, "param_specs"), "till-calib")
    assert sorted(r.id for r in df) == list(range(n))
    for p, (loc, scale) in uniform.items():
        strata = sorted(int((getattr(r, p) - loc) / scale * n) for r in df)
        assert strata == list(range(n)), p
    for p, v in defaults.items():
        if p not in uniform:
            assert all(getattr(r, p) == v for r in df)


def test_posterior_bootstrap_copies_posterior_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    post = {r.sample_id: r for r in read_table(spark, root, "posterior_samples").collect()}
    out = ensembles.posterior_bootstrap(spark, root, n=30).collect()
    assert sorted(r.id for r in out) == list(range(30))
    for r in out:
        src = post[r.sample_id]
        assert (r.a_glen, r.sia_n, r.pseudo_plastic_q, r.z_min, r.z_max) == (src.a_glen, src.sia_n, src.pseudo_plastic_q, src.z_min, src.z_max)
        assert 10.0 <= r.phi_min <= 35.0
