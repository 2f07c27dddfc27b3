"""Names of runs and files as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col


def run_id_text(c) -> Column:
    """Integer text when the id is integer-valued ('12', '12.0' -> '12'), else the id."""
    t = F.trim(as_col(c))
    m = r"^([+-]?[0-9]+)(\.0*)?$"
    as_int = F.regexp_extract(t, m, 1).try_cast("decimal(38,0)").cast("string")
    return F.when(t.rlike(m) & as_int.isNotNull(), as_int).otherwise(t)


def experiment_name(parts: dict) -> Column:
    """'k1_v1_k2_v2' from ordered name parts (values are Columns or literals)."""
    items = []
    for k, v in parts.items():
        items += [F.lit(k), v if isinstance(v, Column) else F.lit(str(v))]
    return F.concat_ws("_", *items)


def output_file(domain: str, grid, experiment) -> Column:
    """'<domain>_g<grid>m_<experiment>.nc'."""
    return F.format_string("%s_g%sm_%s.nc", F.lit(domain.lower()), as_col(grid) if not isinstance(grid, int) else F.lit(grid), as_col(experiment))


def strip_extension(c) -> Column:
    return F.regexp_replace(as_col(c), r"\.[^./]*$", "")


def prefixed(prefix: str, c, folder: str | None = None) -> Column:
    """'<folder>/<prefix><name>' (folder optional): ex_, ts_ and save_ outputs."""
    name = F.concat(F.lit(prefix), as_col(c))
    return F.concat_ws("/", F.lit(folder), name) if folder else name


def comma_list(c) -> Column:
    return F.array_join(as_col(c), ",")
