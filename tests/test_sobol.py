"""Sobol draws and normal quantiles."""

import os
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from nunatak.operators.sobol import normal_quantile, sobol
from nunatak.plans.ensembles import POSTERIOR_ORDER, POSTERIOR_PARAMS, posterior_sobol_draw
from nunatak.sources.tables import read_table


def test_points_fill_every_stratum_once(spark):
    points = np.array(spark.range(1024).select("id", *[sobol("id", k) for k in range(9)]).orderBy("id").collect())[:, 1:]
    for k in range(11):
        n = 1 << k
        assert (np.sort(np.floor(points[:n] * n), axis=0) == np.arange(n)[:, None]).all()
    assert len({tuple(c) for c in points.T}) == 9 and abs(np.corrcoef(points.T) - np.eye(9)).max() < 0.1


def test_normal_quantiles(spark):
    p = [1e-300, 1e-12, 1e-5, 0.01, 0.074, 0.076, 0.3, 0.5, 0.8, 0.93, 0.999999, 0.0, 1.0]
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(p)], "i int, p double").orderBy("i").select(normal_quantile("p")).collect()]
    assert got == [pytest.approx(NormalDist().inv_cdf(x), rel=1e-12) for x in p[:-2]] + [None, None]


def test_drawn_parameters_follow_the_samples(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    drawn = posterior_sobol_draw(spark, root, 4096).toPandas()
    assert list(drawn.columns) == ["id", *POSTERIOR_ORDER] and sorted(drawn["id"]) == list(range(4096))
    samples = read_table(spark, root, "posterior_samples").toPandas()
    for p in POSTERIOR_PARAMS:
        given = samples[p].dropna()
        assert drawn[p].between(given.min(), given.max()).all()
        whole = NormalDist(given.mean(), given.std())
        low, high = whole.cdf(given.min()), whole.cdf(given.max())
        for q in (0.1, 0.5, 0.9):
            assert drawn[p].quantile(q) == pytest.approx(whole.inv_cdf(low + q * (high - low)), abs=0.01 * given.std())
    ranges = {r.param: r for r in read_table(spark, root, "param_specs").where((F.col("set_name") == "flow-calib") & (F.col("kind") == "uniform")).collect()}
    for p in POSTERIOR_ORDER[len(POSTERIOR_PARAMS) :]:
        assert ((drawn[p] - ranges[p]["loc"]) / ranges[p]["scale"]).mean() == pytest.approx(0.5, abs=0.01)
