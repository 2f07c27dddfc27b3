"""Point in polygon for cell centres, by scanline crossings.

An outline is a set of rings of (lon, lat) vertices. After projection, every ring
edge is exploded over the grid rows whose centre line it crosses (an equi-key on the
row index instead of a range join). Per (polygon, row) the crossing abscissas of all
its rings are sorted; a centre is inside when an odd number of crossings lie to its
right, i.e. inside the intervals [c1, c2), [c3, c4), ... Those intervals are turned
into cell index ranges directly, so the output is only the inside cells: no pair of
cell and edge is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nunatak.functions.projection import LambertConformalConic
from nunatak.operators.rowindex import dense_index


RING = ["poly_id", "ring_id"]


def vertex_positions(vertices: DataFrame) -> DataFrame:
    """Vertices with ``g``, their 0-based position in (poly_id, ring_id, seq) order.

    Consecutive vertices of a ring have consecutive positions, so "previous" and
    "next" are equi-joins on ``g`` (a unique key) instead of windows per ring: no task
    ever holds a whole ring, however many vertices it has.
    """
    v = vertices.select(*RING, "seq", "lon", "lat").withColumn("_o", F.struct(*RING, "seq"))
    return dense_index(v, "_o", "g").drop("_o")


def _neighbour(v: DataFrame, shift: int, cols: dict[str, str]) -> DataFrame:
    """For each position ``g``, the named columns of the vertex at ``g + shift`` (same ring)."""
    return v.select((F.col("g") - F.lit(shift)).alias("g"), *RING, *[F.col(c).alias(a) for c, a in cols.items()])


def ring_vertex_counts(vertices: DataFrame) -> DataFrame:
    """(poly_id, ring_id, n): vertices of each ring after dropping consecutive doubles and
    a closing vertex equal to the ring's first.

    A vertex equal to its predecessor is a double. Of the remaining vertices the ring's
    first and last are found by per-ring minimum and maximum position (partial
    aggregates) and fetched by position; the last is a closing copy when it equals the
    first and is not the first itself.
    """
    v = vertex_positions(vertices)
    prev = _neighbour(v, -1, {"lon": "_plon", "lat": "_plat"})
    v = v.join(prev, ["g", *RING], "left")
    double = F.coalesce((F.col("lon") == F.col("_plon")) & (F.col("lat") == F.col("_plat")), F.lit(False))
    kept = v.where(~double).select(*RING, "g", "lon", "lat")
    per_ring = kept.groupBy(*RING).agg(F.count(F.lit(1)).alias("n"), F.min("g").alias("_g0"), F.max("g").alias("_g1"))
    at = kept.select(F.col("g").alias("_gk"), "lon", "lat")
    first = at.select(F.col("_gk").alias("_g0"), F.col("lon").alias("_flon"), F.col("lat").alias("_flat"))
    last = at.select(F.col("_gk").alias("_g1"), F.col("lon").alias("_llon"), F.col("lat").alias("_llat"))
    ends = per_ring.join(first, "_g0").join(last, "_g1")
    closing = (F.col("_g1") > F.col("_g0")) & (F.col("_llon") == F.col("_flon")) & (F.col("_llat") == F.col("_flat"))
    return ends.select(*RING, (F.col("n") - F.when(closing, F.lit(1)).otherwise(F.lit(0))).alias("n"))


def project_vertices(vertices: DataFrame, proj: LambertConformalConic) -> DataFrame:
    x, y = proj.forward(F.col("lon"), F.col("lat"))
    return vertices.withColumn("x", x).withColumn("y", y)


def ring_edges(vertices: DataFrame) -> DataFrame:
    """Edges (p -> q) of the closed rings of projected, positioned vertices.

    Every vertex is joined to the next position of its ring; the last vertex of a ring
    (no next one) is joined to the ring's first, found by its least position. Doubled
    vertices and a repeated closing vertex only add zero-length edges, which cross no
    scanline, so the raw vertex order gives the same crossings as the cleaned ring.
    """
    nxt = _neighbour(vertices, 1, {"x": "qx", "y": "qy"})
    e = vertices.join(nxt, ["g", *RING], "left")
    inner = e.where(F.col("qx").isNotNull()).select(*RING, F.col("x").alias("px"), F.col("y").alias("py"), "qx", "qy")
    # one row per ring on both sides of this join: the rings' last and first vertices
    lasts = e.where(F.col("qx").isNull()).select(*RING, F.col("x").alias("px"), F.col("y").alias("py"))
    g0 = vertices.groupBy(*RING).agg(F.min("g").alias("g"))
    firsts = vertices.join(g0, ["g", *RING]).select(*RING, F.col("x").alias("qx"), F.col("y").alias("qy"))
    closing = lasts.join(firsts, RING).select(*RING, "px", "py", "qx", "qy")
    return inner.unionByName(closing)


def inside_cells(edges: DataFrame, y0: float, dy: float, x0: float, dx: float) -> DataFrame:
    """(poly_id, iy, ix) of grid centres x0 + ix dx, y0 + iy dy inside each polygon.

    An edge (p, q) is crossed by the ray to +x from (x, y) when exactly one of p.y, q.y
    is above y and x is left of the edge at y. Works for any ring orientation, holes
    included (odd-even over all rings of a polygon).
    """
    lo = F.least("py", "qy")
    hi = F.greatest("py", "qy")
    # rows whose centre y satisfies lo <= y < hi
    r0 = F.ceil((lo - F.lit(y0)) / F.lit(dy)).cast("int")
    r1 = (F.ceil((hi - F.lit(y0)) / F.lit(dy)) - 1).cast("int")
    e = edges.where(F.col("py") != F.col("qy")).withColumn("_r", F.sequence(r0 - 1, r1 + 1))
    e = e.select("poly_id", "px", "py", "qx", "qy", F.explode("_r").alias("iy"))
    yc = F.lit(y0) + F.col("iy") * F.lit(dy)
    crosses = (F.col("py") > yc) != (F.col("qy") > yc)
    e = e.where(crosses)
    xint = F.try_divide((F.col("qx") - F.col("px")) * (yc - F.col("py")), F.col("qy") - F.col("py")) + F.col("px")
    c = e.select("poly_id", "iy", xint.alias("xc"))
    per_row = c.groupBy("poly_id", "iy").agg(F.array_sort(F.collect_list("xc")).alias("xs"))
    # pair sorted crossings into inside intervals [x(2k), x(2k+1))
    pairs = F.transform(
        F.sequence(F.lit(0), (F.size("xs") / 2).cast("int") - 1),
        lambda k: F.struct(F.element_at("xs", k * 2 + 1).alias("a"), F.element_at("xs", k * 2 + 2).alias("b")),
    )
    iv = per_row.where(F.size("xs") >= 2).select("poly_id", "iy", F.explode(pairs).alias("p"))
    a, b = F.col("p.a"), F.col("p.b")
    i0 = F.ceil((a - F.lit(x0)) / F.lit(dx)).cast("int")
    i1 = (F.ceil((b - F.lit(x0)) / F.lit(dx)) - 1).cast("int")
    iv = iv.where(b > a).withColumn("ix", F.explode(F.sequence(i0 - 1, F.greatest(i1 + 1, i0 - 1))))
    xc = F.lit(x0) + F.col("ix") * F.lit(dx)
    iv = iv.where((xc >= a) & (xc < b))
    return iv.select("poly_id", "iy", "ix").distinct()


def point_in_polygon(cells: DataFrame, outlines: DataFrame, proj: LambertConformalConic, y0: float, dy: float, x0: float, dx: float) -> DataFrame:
    """(poly_id, iy, ix) of the given grid cells whose centre lies inside an outline."""
    return outline_cells(outlines, proj, y0, dy, x0, dx).join(cells.select("iy", "ix"), ["iy", "ix"], "left_semi")


def outline_cells(outlines: DataFrame, proj: LambertConformalConic, y0: float, dy: float, x0: float, dx: float) -> DataFrame:
    """Cells of a regular grid whose centre lies inside each outline."""
    vertices = project_vertices(vertex_positions(outlines), proj)
    return inside_cells(ring_edges(vertices), y0, dy, x0, dx)
