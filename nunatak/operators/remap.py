"""Remapping between regular grids through reusable weight tables.

A weight table ``(dst_iy, dst_ix, src_iy, src_ix, w, ...)`` is built once from the two
grid definitions (its size depends on the grids, never on the data) and applied to any
number of time steps with one equi-join and one aggregation::

    value(dst) = sum(w * v) / sum(w)    over source cells with a value

Weight tables are generated per target cell with ``explode`` of the few source cells
that can touch it, so no range join or cross join appears in any plan. They are
broadcast only when their row count (known on the driver from the grid sizes) is
below a bound; beyond it the join falls back to a shuffle on the source keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nunatak.sources.descriptors import GridSpec

# Largest weight table broadcast to every executor: about 2 M rows of (dst_iy, dst_ix,
# src_iy, src_ix, w, ox, oy), some 80 MB as a hashed relation; larger tables are joined
# by a shuffle on the source cell instead.
BROADCAST_MAX_ROWS = 2_000_000


def maybe_broadcast(df: DataFrame, rows_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for tables whose row count is proven below ``max_rows``."""
    return F.broadcast(df) if rows_bound <= max_rows else df


def bilinear_weights(
    targets: DataFrame,
    src: GridSpec,
    dst: GridSpec,
    require_inside: bool = True,
) -> DataFrame:
    """Bilinear weights from the nodes of ``src`` to the centres of ``targets`` cells.

    ``targets`` holds (iy, ix) on grid ``dst``. For centre (x, y): fx = (x - x0)/dx,
    i = floor(fx), a = fx - i (same for y with j, b); corners (j,i), (j,i+1), (j+1,i),
    (j+1,i+1) get (1-a)(1-b), a(1-b), (1-a)b, ab. Zero weights are dropped. With
    ``require_inside`` a target any of whose remaining corners lies outside the source
    grid gets no rows; otherwise corners outside simply find no source value.
    """
    x = F.lit(dst.x0) + F.col("ix") * F.lit(dst.dx)
    y = F.lit(dst.y0) + F.col("iy") * F.lit(dst.dy)
    fx = (x - F.lit(src.x0)) / F.lit(src.dx)
    fy = (y - F.lit(src.y0)) / F.lit(src.dy)
    t = targets.select(
        F.col("iy").alias("dst_iy"), F.col("ix").alias("dst_ix"), fx.alias("fx"), fy.alias("fy")
    )
    t = t.withColumn("i", F.floor("fx").cast("int")).withColumn("j", F.floor("fy").cast("int"))
    t = t.withColumn("a", F.col("fx") - F.col("i")).withColumn("b", F.col("fy") - F.col("j"))
    a, b = F.col("a"), F.col("b")
    one = F.lit(1.0)
    corners = F.array(
        F.struct(F.col("j").alias("sj"), F.col("i").alias("si"), ((one - a) * (one - b)).alias("w")),
        F.struct(F.col("j").alias("sj"), (F.col("i") + 1).alias("si"), (a * (one - b)).alias("w")),
        F.struct((F.col("j") + 1).alias("sj"), F.col("i").alias("si"), ((one - a) * b).alias("w")),
        F.struct((F.col("j") + 1).alias("sj"), (F.col("i") + 1).alias("si"), (a * b).alias("w")),
    )
    kept = F.filter(corners, lambda c: c["w"] > 0)
    t = t.withColumn("c", kept)
    if require_inside:
        outside = F.exists(
            F.col("c"),
            lambda c: (c["si"] < 0) | (c["si"] > src.nx - 1) | (c["sj"] < 0) | (c["sj"] > src.ny - 1),
        )
        t = t.where(~outside)
    w = t.select("dst_iy", "dst_ix", F.explode("c").alias("c"))
    return w.select(
        "dst_iy", "dst_ix", F.col("c.sj").alias("src_iy"), F.col("c.si").alias("src_ix"), F.col("c.w").alias("w")
    )


def _overlaps(lo, hi, e0: float, d: float, max_span: int):
    """Array of (index, low, high) of source cells [e0 + i d, e0 + (i+1) d] meeting [lo, hi]."""
    first = F.floor((lo - F.lit(e0)) / F.lit(d)).cast("int")
    idx = F.sequence(first, first + F.lit(max_span))

    def piece(i):
        s_lo = F.lit(e0) + i * F.lit(d)
        s_hi = s_lo + F.lit(d)
        return F.struct(i.alias("i"), F.greatest(lo, s_lo).alias("lo"), F.least(hi, s_hi).alias("hi"))

    return F.filter(F.transform(idx, piece), lambda p: p["hi"] > p["lo"])


def conservative_weights(targets: DataFrame, src: GridSpec, dst: GridSpec) -> DataFrame:
    """First-order conservative weights: overlap area of target and source cells (m2).

    Per axis the source cells meeting a target interval are enumerated by index
    arithmetic (at most ceil(target/source) + 1 per axis), so each target explodes into
    a handful of rows. Also returns the overlap centroid offset from the source centre
    (``ox``, ``oy``), used by the second-order correction.
    """
    tx_lo = F.lit(dst.x_edge) + F.col("ix") * F.lit(dst.dx)
    ty_lo = F.lit(dst.y_edge) + F.col("iy") * F.lit(dst.dy)
    span_x = int(abs(dst.dx) // abs(src.dx)) + 2
    span_y = int(abs(dst.dy) // abs(src.dy)) + 2
    t = targets.select(
        F.col("iy").alias("dst_iy"),
        F.col("ix").alias("dst_ix"),
        _overlaps(tx_lo, tx_lo + F.lit(dst.dx), src.x_edge, src.dx, span_x).alias("px"),
        _overlaps(ty_lo, ty_lo + F.lit(dst.dy), src.y_edge, src.dy, span_y).alias("py"),
    )
    t = t.withColumn("px", F.explode("px")).withColumn("py", F.explode("py"))
    px, py = F.col("px"), F.col("py")
    src_x = F.lit(src.x0) + px["i"] * F.lit(src.dx)
    src_y = F.lit(src.y0) + py["i"] * F.lit(src.dy)
    return t.select(
        "dst_iy",
        "dst_ix",
        py["i"].alias("src_iy"),
        px["i"].alias("src_ix"),
        ((px["hi"] - px["lo"]) * (py["hi"] - py["lo"])).alias("w"),
        ((px["lo"] + px["hi"]) / 2 - src_x).alias("ox"),
        ((py["lo"] + py["hi"]) / 2 - src_y).alias("oy"),
    )


def apply_weights(
    values: DataFrame,
    weights: DataFrame,
    variables: Sequence[str],
    keys: Sequence[str],
    weights_rows_bound: int | None = None,
    weight_sum_as: str | None = None,
) -> DataFrame:
    """Sparse matrix x field: per (keys, target) sum(w v) / sum(w) over valid sources.

    ``values`` holds (keys..., iy, ix, variables...) on the source grid. Each variable
    is normalised over its own valid (non-null) sources; a target with no valid source
    gets null. ``weight_sum_as`` also returns sum(w) over joined sources.
    """
    v = values.withColumnRenamed("iy", "src_iy").withColumnRenamed("ix", "src_ix")
    w = weights if weights_rows_bound is None else maybe_broadcast(weights, weights_rows_bound)
    j = v.join(w, ["src_iy", "src_ix"])
    aggs = []
    for name in variables:
        c = F.col(name)
        wv = F.when(c.isNotNull(), F.col("w") * c)
        ws = F.when(c.isNotNull(), F.col("w"))
        aggs.append((F.sum(wv) / F.sum(ws)).alias(name))
    if weight_sum_as:
        aggs.append(F.sum("w").alias(weight_sum_as))
    out = j.groupBy(*keys, "dst_iy", "dst_ix").agg(*aggs)
    return out.withColumnRenamed("dst_iy", "iy").withColumnRenamed("dst_ix", "ix").select(
        *keys, "iy", "ix", *variables, *([weight_sum_as] if weight_sum_as else [])
    )


def neighbour_values(values: DataFrame, variables: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Each source row with the values of its east, west, north and south neighbours.

    Every row is sent to itself and to its four neighbours; one aggregation per cell
    gathers them (one shuffle, no self-joins).
    """
    roles = F.array(
        F.struct(F.lit("self").alias("role"), F.col("iy").alias("ty"), F.col("ix").alias("tx")),
        F.struct(F.lit("w").alias("role"), F.col("iy").alias("ty"), (F.col("ix") + 1).alias("tx")),
        F.struct(F.lit("e").alias("role"), F.col("iy").alias("ty"), (F.col("ix") - 1).alias("tx")),
        F.struct(F.lit("s").alias("role"), (F.col("iy") + 1).alias("ty"), F.col("ix").alias("tx")),
        F.struct(F.lit("n").alias("role"), (F.col("iy") - 1).alias("ty"), F.col("ix").alias("tx")),
    )
    e = values.select(*keys, *variables, F.explode(roles).alias("r"))
    aggs = [F.max(F.when(F.col("r.role") == "self", F.lit(1))).alias("_self")]
    for v in variables:
        for role in ("self", "e", "w", "n", "s"):
            aggs.append(F.max(F.when(F.col("r.role") == role, F.col(v))).alias(f"{v}_{role}"))
    for role in ("e", "w", "n", "s"):
        aggs.append(F.max(F.when(F.col("r.role") == role, F.lit(1))).alias(f"_has_{role}"))
    g = e.groupBy(*keys, F.col("r.ty").alias("iy"), F.col("r.tx").alias("ix")).agg(*aggs)
    return g.where(F.col("_self") == 1).drop("_self")


def remap_conservative2(
    values: DataFrame,
    weights: DataFrame,
    variables: Sequence[str],
    keys: Sequence[str],
    src: GridSpec,
    weights_rows_bound: int | None = None,
) -> DataFrame:
    """Second-order conservative remap: v + gx (xc - xs) + gy (yc - ys) per overlap.

    gx = (v_east - v_west) / (2 dx) from the neighbouring source cells of the same
    time step, 0 when either neighbour is absent (same for gy). ``weights`` must carry
    the overlap centroid offsets ``ox``, ``oy`` of :func:`conservative_weights`.
    """
    nb = neighbour_values(values, variables, keys)
    cols = [*keys, "iy", "ix"]
    for v in variables:
        gx = F.when((F.col("_has_e") == 1) & (F.col("_has_w") == 1), (F.col(f"{v}_e") - F.col(f"{v}_w")) / F.lit(2 * src.dx)).otherwise(F.lit(0.0))
        gy = F.when((F.col("_has_n") == 1) & (F.col("_has_s") == 1), (F.col(f"{v}_n") - F.col(f"{v}_s")) / F.lit(2 * src.dy)).otherwise(F.lit(0.0))
        cols += [F.col(f"{v}_self").alias(v), gx.alias(f"_gx_{v}"), gy.alias(f"_gy_{v}")]
    nb = nb.select(*cols)
    v2 = nb.withColumnRenamed("iy", "src_iy").withColumnRenamed("ix", "src_ix")
    w = weights if weights_rows_bound is None else maybe_broadcast(weights, weights_rows_bound)
    j = v2.join(w, ["src_iy", "src_ix"])
    aggs = []
    for v in variables:
        corrected = F.col(v) + F.col(f"_gx_{v}") * F.col("ox") + F.col(f"_gy_{v}") * F.col("oy")
        ok = F.col(v).isNotNull()
        aggs.append((F.sum(F.when(ok, F.col("w") * corrected)) / F.sum(F.when(ok, F.col("w")))).alias(v))
    out = j.groupBy(*keys, "dst_iy", "dst_ix").agg(*aggs)
    return out.withColumnRenamed("dst_iy", "iy").withColumnRenamed("dst_ix", "ix").select(*keys, "iy", "ix", *variables)


def nearest_source_index(coord, origin: float, step: float, n: int):
    """Nearest source index of a coordinate; exact halves go to the lower index; clamped."""
    f = (coord - F.lit(origin)) / F.lit(step)
    i = F.ceil(f - F.lit(0.5)).cast("int")
    return F.least(F.greatest(i, F.lit(0)), F.lit(n - 1))


def remap_nearest(values: DataFrame, targets: DataFrame, src: GridSpec, dst: GridSpec, variables: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Nearest-neighbour remap between regular grids by index arithmetic and an equi-join."""
    x = F.lit(dst.x0) + F.col("ix") * F.lit(dst.dx)
    y = F.lit(dst.y0) + F.col("iy") * F.lit(dst.dy)
    t = targets.select("iy", "ix", nearest_source_index(y, src.y0, src.dy, src.ny).alias("src_iy"), nearest_source_index(x, src.x0, src.dx, src.nx).alias("src_ix"))
    v = values.select(*keys, F.col("iy").alias("src_iy"), F.col("ix").alias("src_ix"), *variables)
    return t.join(v, ["src_iy", "src_ix"]).select(*keys, "iy", "ix", *variables)


def remap_bilinear(values: DataFrame, targets: DataFrame, src: GridSpec, dst: GridSpec, variables: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Bilinear weights and their application in one call."""
    return apply_weights(values, bilinear_weights(targets, src, dst), variables, keys)


def remap_conservative(values: DataFrame, targets: DataFrame, src: GridSpec, dst: GridSpec, variables: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """First-order conservative remap by overlap area."""
    return apply_weights(values, conservative_weights(targets, src, dst).drop("ox", "oy"), variables, keys)
