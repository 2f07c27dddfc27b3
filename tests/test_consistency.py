"""Checks of inputs against each other, on a few cells with values worked out by hand or by a plain loop."""

import random

import pytest

from nunatak.plans.consistency import flux_divergence, regional_seasons, till_strength
from nunatak.plans.ensembles import PARAMS, clean_ensemble
from nunatak.plans.flux_report import flux_trends


def test_divergence_of_a_linear_flux(spark):
    cells = [(y, x, 2.0 * x, 3.0 * y, 100.0 + x) for y in range(4) for x in range(4) if (y, x) != (3, 2)]
    out = flux_divergence(spark.createDataFrame(cells, "iy int, ix int, fx double, fy double, thickness double"), 500.0)
    found = {(r.iy, r.ix): (r.divergence, r.thickness) for r in out.collect()}
    assert set(found) == {c[:2] for c in cells}
    assert {k: d for k, (d, _) in found.items() if d is not None} == pytest.approx({k: 0.01 for k in ((1, 1), (1, 2), (2, 1))})
    assert all(t == 100.0 + x for (_, x), (_, t) in found.items())


def test_till_strength_equals_a_loop_over_all_cells(spark):
    rng = random.Random(3)
    beds = [float(rng.randint(-300, 900)) for _ in range(400)] + [100.0] * 200
    runs = [("a", 0.0, 500.0, 5.0, 40.0), ("b", 100.0, 101.0, 10.0, 30.0), ("c", -900.0, 100.0, 5.0, 5.0), ("d", 7.0, 7.0, 5.0, 40.0),
            ("e", None, 7.0, 5.0, 40.0), ("f", 1000.0, 2000.0, 5.0, 40.0), ("g", 0.0, 500.0, 5.0, 40.0)]
    table = spark.createDataFrame(runs, "run_id string, z_min double, z_max double, phi_min double, phi_max double")
    found = {r.run_id: r for r in till_strength(table, spark.createDataFrame([(b,) for b in beds], "bed double")).collect()}
    assert len(found) == len(runs) and all(r.n_cells == len(beds) for r in found.values())
    for name, low, high, weak, strong in runs:
        r = found[name]
        if low is None or low >= high:
            assert (r.mean_phi, r.share_low, r.share_high) == (None, None, None)
            continue
        angles = [weak + (strong - weak) * min(1.0, max(0.0, (b - low) / (high - low))) for b in beds]
        assert r.mean_phi == pytest.approx(sum(angles) / len(beds))
        assert (r.share_low, r.share_high) == pytest.approx((sum(b <= low for b in beds) / len(beds), sum(b >= high for b in beds) / len(beds)))
    none = till_strength(table, spark.createDataFrame([], "bed double")).collect()
    assert {(r.n_cells, r.mean_phi) for r in none} == {(0, None)} and len(none) == len(runs)


def test_seasons_need_every_month(spark):
    months = [(1, 2004 + (m < 10), m, 0, 0, float(m)) for m in (10, 11, 12, *range(1, 9))] + [(1, 2005, 9, 0, 0, None)]
    rows = regional_seasons(spark.createDataFrame(months, "run_id long, year int, month int, iy int, ix int, smb double")).collect()
    assert [(r.year, r.season, r.modelled) for r in rows] == [(2005, "winter", 43.0)]


def test_trend_leaves_out_years_without_a_sigma(spark):
    nan = float("nan")
    rows = [("melt", 1, 2, 2000 + t, 5.0 + 3.0 * t, 0.5 + t) for t in range(4)] + [("melt", 1, 2, 2010, 1e6, 0.0), ("melt", 1, 2, 2011, nan, 1.0), ("melt", 1, 3, 2000, 7.0, 2.0)]
    found = {r.sector_group: r for r in flux_trends(spark.createDataFrame(rows, "sheet string, basin_id long, sector_group int, year int, val double, sigma double")).collect()}
    assert found[2].n_years == 4 and found[2].slope == pytest.approx(3.0)
    assert (found[3].n_years, found[3].slope, found[3].slope_sigma, found[3].weighted_mean) == (1, None, None, 7.0)


def test_a_missing_parameter_equals_its_default(spark):
    """Two rows of a run that differ only by a null and the default it stands for are one."""
    schema = "id string, climate string, climate_file string, " + ", ".join(f"{p} double" for p in PARAMS)
    rows = [("7", "given_flux", "f.nc", *[1.0] * 9), ("7.0", "given_flux", "f.nc", None, *[1.0] * 8), ("8", "given_flux", "f.nc", *[1.0] * 9), ("8", "given_flux", "f.nc", *[2.0] * 9)]
    clean, quarantine = clean_ensemble(spark.createDataFrame(rows, schema), {PARAMS[0]: 1.0})
    assert [r.run_id for r in clean.collect()] == ["7"] and [r.run_id for r in quarantine.collect()] == ["8", "8"]
