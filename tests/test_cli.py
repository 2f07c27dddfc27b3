"""The job registry and the command-line runner."""

import os

from nunatak.__main__ import main
from nunatak.jobs import JOBS


def test_registry_is_complete():
    assert len(JOBS) >= 60 and all(callable(f) for f in JOBS.values())


def test_cli_lists_and_runs(spark, data_dir, scratch, capsys):
    assert main(["list"]) == 0
    assert "monthly_forcing_stats:" in capsys.readouterr().out
    out = f"{scratch}/monthly"
    assert main(["run", "monthly_forcing_stats", os.path.join(data_dir, "sf0.001"), out, "--partition-by", "month"]) == 0
    assert spark.read.parquet(out).count() == JOBS["monthly_forcing_stats"](spark, os.path.join(data_dir, "sf0.001")).count()
