"""Gap filling by repeated neighbour-mean sweeps.

Sweep k gives every cell that was missing in the input the mean of the non-missing
values of its four edge neighbours as they stood after sweep k-1; a cell with no
such neighbour keeps its previous value. Observed cells never change.

Two forms give the same result:

* :func:`fill_gaps_tiled` (used by the jobs) sends every cell to its tile and to the
  tiles whose halo of ``sweeps`` cells holds it, and runs all sweeps of a tile on a
  dense numpy array inside one ``applyInPandas`` group: one shuffle in all, and a group
  is bounded by the tile size.
* :func:`fill_gaps` is plain Spark: only missing cells change, so the observed
  neighbours' contribution (sum and count per missing cell) is computed once; each
  sweep then moves only the missing cells' values to their missing neighbours, as one
  exploded message table and one aggregation (one shuffle per sweep). Lineage is cut
  with a reliable checkpoint in the shared checkpoint folder every few sweeps, so a
  lost executor recomputes at most those sweeps. It is used when the halo would be
  large against the tile, and as the yardstick of the tiled form in the tests.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nunatak.session import reliable_checkpoint

_NEIGHBOURS = [(1, 0), (-1, 0), (0, 1), (0, -1)]


def _spread(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Each valued cell sent to its four neighbours as (groups..., iy, ix, value)."""
    offs = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _NEIGHBOURS])
    e = df.where(F.col(value).isNotNull()).select(*groups, "iy", "ix", value, F.explode(offs).alias("o"))
    return e.select(
        *groups, (F.col("iy") + F.col("o.dy")).alias("iy"), (F.col("ix") + F.col("o.dx")).alias("ix"), F.col(value).alias("v")
    )


def _sweep(state: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """One sweep as a single aggregation: each missing cell sends its own row to itself
    and its current value (if any) to its four neighbours; rows without a self message
    (neighbours that are not missing cells) are dropped."""
    msgs = F.array(
        F.struct(F.lit(0).alias("dy"), F.lit(0).alias("dx"), F.lit(True).alias("own")),
        *[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx"), F.lit(False).alias("own")) for dy, dx in _NEIGHBOURS],
    )
    m = state.select(*groups, "iy", "ix", "fs", "fn", value, F.explode(msgs).alias("m"))
    own = F.col("m.own")
    m = m.where(own | F.col(value).isNotNull())
    g = m.groupBy(*groups, (F.col("iy") + F.col("m.dy")).alias("iy"), (F.col("ix") + F.col("m.dx")).alias("ix")).agg(
        F.max(F.when(own, F.lit(1))).alias("_own"),
        F.max(F.when(own, F.col("fs"))).alias("fs"),
        F.max(F.when(own, F.col("fn"))).alias("fn"),
        F.max(F.when(own, F.col(value))).alias("_prev"),
        F.sum(F.when(~own, F.col(value))).alias("ds"),
        F.count(F.when(~own, F.col(value))).alias("dn"),
    )
    g = g.where(F.col("_own") == 1)
    total_n = F.col("fn") + F.col("dn")
    mean = (F.col("fs") + F.coalesce("ds", F.lit(0.0))) / total_n
    return g.select(*groups, "iy", "ix", "fs", "fn", F.when(total_n > 0, mean).otherwise(F.col("_prev")).alias(value))


def fill_gaps(
    cells: DataFrame, value: str, sweeps: int, checkpoint_every: int = 10, groups: Sequence[str] = ()
) -> DataFrame:
    """(groups..., iy, ix, value, filled) after ``sweeps`` sweeps.

    ``cells`` has one row per cell (per cell and group when ``groups`` names key
    columns such as a year: each group is a separate field, filled on its own).
    """
    groups = list(groups)
    keys = [*groups, "iy", "ix"]
    missing = cells.where(F.col(value).isNull()).select(*keys)
    observed = cells.where(F.col(value).isNotNull())
    fixed = (
        _spread(observed, value, groups)
        .join(missing, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.sum("v").alias("fs"), F.count("v").alias("fn"))
    )
    state = missing.join(fixed, keys, "left").select(
        *keys, F.coalesce("fs", F.lit(0.0)).alias("fs"), F.coalesce("fn", F.lit(0)).alias("fn"),
        F.lit(None).cast("double").alias(value),
    )
    state = reliable_checkpoint(state)
    for k in range(1, sweeps + 1):
        state = _sweep(state, value, groups)
        if k % checkpoint_every == 0 or k == sweeps:
            state = reliable_checkpoint(state)
    filled = state.select(*keys, value, F.lit(True).alias("filled"))
    kept = observed.select(*keys, value, F.lit(False).alias("filled"))
    return kept.unionByName(filled)


def filled_outward(field: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``field`` with every gap (NaN) filled from its surroundings, and the sweep that filled each cell.

    A sweep gives each gap beside filled cells the mean of those edge neighbours; observed
    cells have sweep 0. A field without any value stays as it is, with sweep -1.
    """
    width = field.shape[1] + 2
    value = np.pad(field, 1, constant_values=np.nan).ravel()
    sweep = np.pad(np.where(np.isnan(field), -1, 0), 1, constant_values=-2).ravel()  # the border is never filled
    beside = np.array([-width, width, -1, 1])
    new, step = np.flatnonzero(sweep == 0), 0
    while True:
        edge = np.unique(new[:, None] + beside)
        new = edge[sweep[edge] == -1]
        if not len(new):
            break
        step += 1
        known = sweep[new[:, None] + beside] >= 0
        value[new] = np.where(known, value[new[:, None] + beside], 0.0).sum(axis=1) / known.sum(axis=1)
        sweep[new] = step
    inner = lambda a: a.reshape(-1, width)[1:-1, 1:-1].copy()
    return inner(value), inner(sweep)


def filled_smoothly(field: np.ndarray, precision: float = 1e-6) -> np.ndarray:
    """``field`` with every gap (NaN) filled so that each filled value is the mean of its edge neighbours.

    There is one such surface; filled values lie within ``precision`` of it, relative to the smallest given value. The
    equations are solved by conjugate gradients. What is left of them bounds the error: it is at most the largest
    rest times the longest time that a random walk from a gap takes to meet a given value, which the same equations
    give. A field without any value stays as it is.
    """
    known = ~np.isnan(field)
    if known.all() or not known.any():
        return field.copy()
    around = lambda a: (b := np.pad(a, 1))[:-2, 1:-1] + b[2:, 1:-1] + b[1:-1, :-2] + b[1:-1, 2:]
    free, degree = ~known, around(np.ones_like(field))
    applied = lambda u: np.where(free, degree * u - around(u), 0.0)

    def solved(right: np.ndarray, most: float) -> np.ndarray:
        """Zero on given cells; each equation holds up to ``most``."""
        u = np.zeros_like(field)
        while np.abs(rest := (right - applied(u)) / degree).max() > most:  # starts anew when rounding has added up
            rest = rest * degree
            way, size = rest, np.vdot(rest, rest)
            for _ in range(field.size):
                ahead = applied(way)
                step = size / np.vdot(way, ahead)
                u = u + step * way
                rest = rest - step * ahead
                if np.abs(rest).max() <= most:
                    break
                size, before = np.vdot(rest, rest), size
                way = rest + size / before * way
        return u

    longest = 2 * solved(np.where(free, degree, 0.0), 0.5).max()
    middle = field[known].mean()
    given = np.where(known, field - middle, 0.0)
    scale = max(np.abs(field[known]).min() * precision, np.abs(given).max() * 1e-9)
    filled = solved(np.where(free, around(given), 0.0), scale / longest) + middle
    return np.where(known, field, np.clip(filled, field[known].min(), field[known].max()))


def fill_gaps_tiled(
    cells: DataFrame, value: str, sweeps: int, groups: Sequence[str] = (), tile: int = 256
) -> DataFrame:
    """Same result as :func:`fill_gaps`, computed per tile in one shuffle.

    After ``k`` sweeps a cell's value depends only on cells within ``k`` steps, so a
    tile of ``tile`` x ``tile`` cells is filled exactly from the tile plus a halo of
    ``sweeps`` cells around it. Every cell is sent to its own tile and to the tiles
    whose halo holds it (at most four when ``sweeps <= tile``); one ``applyInPandas``
    group per (groups..., tile) runs the sweeps on a dense numpy array and returns
    its own cells. A group holds at most (tile + 2 sweeps)^2 cells whatever the size
    of the field, and the plan has one shuffle instead of one per sweep.

    With more than ``tile / 4`` sweeps the halo would copy every cell into many tiles,
    so the per-sweep form :func:`fill_gaps` (same result) is used instead.
    """
    groups = list(groups)
    halo, size = int(sweeps), int(tile)
    if halo * 4 > size:
        return fill_gaps(cells, value, sweeps, groups=groups)
    lo_y, hi_y = F.floor((F.col("iy") - halo) / size), F.floor((F.col("iy") + halo) / size)
    lo_x, hi_x = F.floor((F.col("ix") - halo) / size), F.floor((F.col("ix") + halo) / size)
    df = cells.select(*groups, "iy", "ix", F.col(value).cast("double").alias("_v"))
    df = df.withColumn("_ty", F.explode(F.sequence(lo_y, hi_y))).withColumn("_tx", F.explode(F.sequence(lo_x, hi_x)))
    group_fields = [f for f in cells.schema.fields if f.name in groups]
    out_schema = T.StructType(
        [*group_fields, T.StructField("iy", T.IntegerType()), T.StructField("ix", T.IntegerType()),
         T.StructField(value, T.DoubleType()), T.StructField("filled", T.BooleanType())]
    )

    def fill_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        ty, tx = int(pdf["_ty"].iat[0]), int(pdf["_tx"].iat[0])
        y0, x0, n = ty * size - halo, tx * size - halo, size + 2 * halo
        r = pdf["iy"].to_numpy(dtype=np.int64) - y0 + 1
        c = pdf["ix"].to_numpy(dtype=np.int64) - x0 + 1
        cur = np.full((n + 2, n + 2), np.nan)
        present = np.zeros((n + 2, n + 2), dtype=bool)
        present[r, c] = True
        cur[r, c] = pdf["_v"].to_numpy(dtype=np.float64, na_value=np.nan)
        missing = (present & np.isnan(cur))[1:-1, 1:-1]
        for _ in range(halo):
            ok = present & ~np.isnan(cur)
            v = np.where(ok, cur, 0.0)
            total = v[:-2, 1:-1] + v[2:, 1:-1] + v[1:-1, :-2] + v[1:-1, 2:]
            count = ok[:-2, 1:-1].astype(np.int64) + ok[2:, 1:-1] + ok[1:-1, :-2] + ok[1:-1, 2:]
            inner = cur[1:-1, 1:-1]
            mean = np.divide(total, count, out=inner.copy(), where=count > 0)
            cur[1:-1, 1:-1] = np.where(missing, mean, inner)
        home = ((pdf["iy"] // size) == ty) & ((pdf["ix"] // size) == tx)
        h = pdf[home.to_numpy()]
        hr, hc = r[home.to_numpy()], c[home.to_numpy()]
        vals = cur[hr, hc]
        out = h[groups].copy() if groups else pd.DataFrame(index=h.index)
        out["iy"] = h["iy"].astype("int32")
        out["ix"] = h["ix"].astype("int32")
        out[value] = np.where(np.isnan(vals), None, vals)
        out["filled"] = missing[hr - 1, hc - 1]
        return out

    return df.groupBy(*groups, "_ty", "_tx").applyInPandas(fill_tile, out_schema)
