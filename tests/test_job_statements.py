"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from nunatak.jobs import JOBS
from nunatak.plans import job_statement, statement_names
from tests.compare import compare

# fixed-size grid jobs: their output does not depend on the scale, run them once
GRID_ONLY = {"cell_centres_lonlat", "cell_corner_bounds", "rotated_pole_coords", "grid_descriptor_parse", "grid_size_at_resolution"}


def test_every_statement_has_a_job():
    assert set(statement_names()) <= set(JOBS)


@pytest.mark.parametrize("name", statement_names())
def test_job_matches_statement_small(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    ok, msg = compare(JOBS[name](spark, root), job_statement(name), root)
    assert ok, msg


@pytest.mark.parametrize("name", [n for n in statement_names() if n not in GRID_ONLY])
def test_job_matches_statement_odd_rows(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    ok, msg = compare(JOBS[name](spark, root), job_statement(name), root)
    assert ok, msg
