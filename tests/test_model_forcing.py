"""Forcing from the regional model and the yearly climate table, against plain pandas over the same rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from nunatak.operators.fill import filled_outward
from nunatak.plans import forcing, grids, regional
from nunatak.sources.tables import read_table


def test_regional_months_are_weighted_means_of_glacier_cells(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    records = read_table(spark, root, "regional_fields").toPandas().rename(columns={"iy": "src_iy", "ix": "src_ix"}).replace(-9999.0, np.nan)
    records.loc[records["mask"] == 0, "smb"] = np.nan
    records["pr"] /= 910
    near = grids.rotated_remap_weights(spark, root).where("dst_iy % 20 = 3 and dst_ix % 20 = 7").toPandas().merge(records, on=["src_iy", "src_ix"])
    got = regional.regional_forcing_build(spark, root)
    months = records[["run_id", "year", "month"]].drop_duplicates()
    assert got.count() == 50_000 * len(months) and got.where("ice_surface_temp is null or precipitation is null").count() == 0
    rows = {(r.run_id, r.year, r.month, r.iy, r.ix): r for r in got.where("iy % 20 = 3 and ix % 20 = 7").collect()}
    for key, c in near.groupby(["run_id", "year", "month", "dst_iy", "dst_ix"]):
        for name, column in (("smb", "climatic_mass_balance"), ("tas", "ice_surface_temp"), ("pr", "precipitation")):
            v = c[c[name].notna()]
            if len(v):
                assert rows[key][column] == pytest.approx((v.w * v[name]).sum() / v.w.sum())
            elif name == "smb":
                assert rows[key][column] == -200_000
        if c.w.max() > 0.5:  # the nearest corner is beyond doubt
            assert rows[key]["mask"] == c.loc[c.w.idxmax(), "mask"]


def test_filling_outward_leaves_an_empty_field_empty():
    assert np.isnan(filled_outward(np.full((2, 3), np.nan))[0]).all()
    field, sweep = filled_outward(np.array([[1.0, np.nan, np.nan, 4.0], [3.0, np.nan, np.nan, np.nan]]))
    np.testing.assert_allclose(field, [[1, 1, 4, 4], [3, 3, 11 / 3, 4]])
    assert sweep.tolist() == [[0, 1, 1, 0], [0, 1, 2, 1]]


def test_yearly_temperature_lies_between_the_control_run_s_values(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = regional.climate_forcing_build(spark, root).cache()
    control = forcing.temperature_forcing_yearly(spark, root).where("run_id = 1").groupBy("year").agg(F.min("tas_mean").alias("lo"), F.max("tas_mean").alias("hi"))
    assert out.count() == out.select("year", "iy", "ix").distinct().count() > 0
    assert out.join(control, "year").where("ice_surface_temp not between lo - 1e-9 and hi + 1e-9").count() == 0


def dealt_out(df):
    """What the shuffles of a job's plan deal rows out by."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_regional_months_are_dealt_out_before_they_become_cells(spark, data_dir):
    shuffles = dealt_out(regional.regional_forcing_build(spark, f"{data_dir}/sf0.001"))
    assert shuffles and not any("dst_iy" in line for line in shuffles)


def test_smoothly_filled_months_are_dealt_out_once(spark, data_dir):
    shuffles = dealt_out(regional.regional_smooth_fill(spark, f"{data_dir}/sf0.001"))
    assert len([line for line in shuffles if "run_id" in line]) == 1 and not any("dst_iy" in line for line in shuffles)
