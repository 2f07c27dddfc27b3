"""Whole jobs over a folder of input tables.

Each public job takes ``(spark, root)``, where ``root`` is the folder holding the
Parquet tables, and returns a lazy DataFrame. Writers that persist a job's product
live beside it and take the output path as an argument.
"""

from __future__ import annotations

from importlib import resources


def job_statement(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when such a statement exists.

    The SQL reads the input tables as views under their own names; the tests run it
    beside the Spark job and compare the two results.
    """
    f = resources.files("nunatak.plans").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def statement_names() -> list[str]:
    d = resources.files("nunatak.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
