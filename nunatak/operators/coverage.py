"""Exact area of grid cells inside polygons, from the polygons' edges.

Edges are cut where they cross the lines between cells. In its cell each piece bounds the
area between itself and the cell's right side, and it counts in full for all cells further
right in the row. Added up with their signs over a closed ring, pieces give every cell's area
and first moments; cells between two crossed ones get the running sum of their row. The work
grows with the length of the outline and the area inside, and no cell is tried against an edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Shares of a cell below this are rounding.
LEAST = 1e-9


def _cuts(p: Column, q: Column) -> Column:
    """Where between ``p`` (0) and ``q`` (1) whole numbers lie."""
    first, last = F.ceil(F.least(p, q)), F.floor(F.greatest(p, q))
    at = F.transform(F.sequence(first, last), lambda k: F.try_divide(k - p, q - p))
    return F.when((first <= last) & (p != q), at).otherwise(F.array().cast("array<double>"))


def covered_cells(edges: DataFrame, keys: Sequence[str], nx: int, ny: int) -> DataFrame:
    """Cells of an ``nx`` x ``ny`` grid with a part inside each polygon: ``keys``, ``iy``, ``ix``, ``area``, ``cx``, ``cy``.

    ``edges`` has ``keys``, the ends ``px``, ``py``, ``qx``, ``qy`` in cells (cell 0 spans 0 to 1) and ``sign``: 1 for rings
    that run clockwise around an area that counts, and for counter-clockwise holes, else -1. ``area`` is a share of the
    cell, and ``cx``, ``cy`` is the centroid of the part inside. Edges without length change nothing.
    """
    p = {c: F.col(c) for c in ("px", "py", "qx", "qy")}
    seen = edges.where((F.greatest("py", "qy") > 0) & (F.least("py", "qy") < ny) & (F.least("px", "qx") < nx) & (p["py"] != p["qy"]))
    cuts = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _cuts(p["px"], p["qx"]), _cuts(p["py"], p["qy"]))))
    pieces = seen.withColumn("_cuts", cuts)
    pieces = pieces.withColumn("_piece", F.explode(F.arrays_zip(F.slice("_cuts", 1, F.size("_cuts") - 1).alias("a"), F.slice("_cuts", 2, F.size("_cuts") - 1).alias("b"))))
    at = lambda t, a, b: p[a] + F.col(f"_piece.{t}") * (p[b] - p[a])
    pieces = pieces.select(*keys, "sign", at("a", "px", "qx").alias("xa"), at("a", "py", "qy").alias("ya"), at("b", "px", "qx").alias("xb"), at("b", "py", "qy").alias("yb"))
    # what lies left of the grid counts for the cells right of it only
    ix, iy = F.greatest(F.floor((F.col("xa") + F.col("xb")) / 2), F.lit(-1)), F.floor((F.col("ya") + F.col("yb")) / 2)
    pieces = pieces.withColumns({"ix": ix.cast("int"), "iy": iy.cast("int")}).where(F.col("iy").between(0, ny - 1) & (F.col("ix") < nx))
    xa, xb, ya, yb = (F.col(c) - F.col(i) for c, i in (("xa", "ix"), ("xb", "ix"), ("ya", "iy"), ("yb", "iy")))
    dy = F.col("sign") * (yb - ya)
    ydy, xydy = dy * (ya + yb) / 2, dy * (2 * xa * ya + 2 * xb * yb + xa * yb + xb * ya) / 6
    sums = {"dy": dy, "ydy": ydy, "a": dy * (1 - (xa + xb) / 2), "mx": dy * (1 - (xa * xa + xa * xb + xb * xb) / 3) / 2, "my": ydy - xydy}
    cells = pieces.groupBy(*keys, "iy", "ix").agg(*[F.sum(v).alias(k) for k, v in sums.items()])
    row = Window.partitionBy(*keys, "iy").orderBy("ix")
    left = lambda c: F.coalesce(F.sum(c).over(row.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    cells = cells.withColumns({"full": left("dy"), "yfull": left("ydy"), "next": F.coalesce(F.lead("ix").over(row), F.lit(nx))})
    between = F.abs(F.col("full") + F.col("dy")) > LEAST
    cells = cells.withColumn("at", F.explode(F.when(between, F.sequence("ix", F.col("next") - 1)).otherwise(F.array("ix"))))
    own = F.col("at") == F.col("ix")
    total = lambda part, running, step: F.when(own, F.col(part) + F.col(running)).otherwise(F.col(running) + F.col(step))
    found = cells.select(
        *keys, "iy", F.col("at").alias("ix"), total("a", "full", "dy").alias("area"),
        F.when(own, F.col("mx") + F.col("full") / 2).otherwise((F.col("full") + F.col("dy")) / 2).alias("mx"), total("my", "yfull", "ydy").alias("my"),
    )
    found = found.where((F.col("ix") >= 0) & (F.col("area") > LEAST))
    return found.select(*keys, "iy", "ix", "area", (F.col("ix") + F.col("mx") / F.col("area")).alias("cx"), (F.col("iy") + F.col("my") / F.col("area")).alias("cy"))


def outline_fractions(edges: DataFrame, x_edge: float, dx: float, y_edge: float, dy: float, nx: int, ny: int) -> DataFrame:
    """Share of every grid cell inside each outline, holes left out: ``poly_id``, ``iy``, ``ix``, ``area``, ``cx``, ``cy``.

    ``edges`` are those of closed projected rings; ring 0 is the outer one. Rings may run either way.
    """
    unit = edges.select(
        "poly_id", "ring_id", ((F.col("px") - x_edge) / dx).alias("px"), ((F.col("py") - y_edge) / dy).alias("py"),
        ((F.col("qx") - x_edge) / dx).alias("qx"), ((F.col("qy") - y_edge) / dy).alias("qy"),
    )
    turn = F.signum(F.sum(F.col("px") * F.col("qy") - F.col("qx") * F.col("py")))
    rings = unit.groupBy("poly_id", "ring_id").agg(turn.alias("turn"))
    sign = F.when(F.col("ring_id") == 0, -F.col("turn")).otherwise(F.col("turn")).alias("sign")
    return covered_cells(unit.join(rings, ["poly_id", "ring_id"]).select("poly_id", "px", "py", "qx", "qy", sign), ["poly_id"], nx, ny)
