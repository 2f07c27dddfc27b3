"""Baseline forcing of the regional model on polar stereographic grids of many resolutions.

Between four neighbouring cells of the regional model lies one square, and every target cell has its
centre in one square only. Where they lie is the same for every run, so each square finds its target cells once and then
takes the values of its four corners from every run: only the model's own cells are shuffled, never the hundreds of target
cells that the finest grids have in each of them.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.functions.projection import NORTH_POLAR, rotated_to_geographic
from nunatak.plans.grids import region_grids, rotated_index
from nunatak.plans.regional import NO_BALANCE, regional_records
from nunatak.session import reliable_checkpoint, spread_groups
from nunatak.sources.descriptors import GridSpec

RESOLUTIONS = (18000, 9000, 6000, 4500, 3600, 3000, 2400, 1800, 1500, 1200, 900, 600, 450, 300)
FIELDS = ("smb", "tas", "pr")
#: Offsets (row, column) of a square's corners from its first one.
CORNERS = ((0, 0), (0, 1), (1, 0), (1, 1))
#: Metres by which the sides of a square may bulge beyond its corners; those of 5 km squares do by less than 10.
BULGE = 100.0


def baseline_means(records: DataFrame) -> DataFrame:
    """Mean of each cell over a run's first month to the same month a year later, both included."""
    month = F.col("year") * 12 + F.col("month")
    first = records.groupBy("run_id").agg(F.min(month).alias("first"))
    # one row for each run: without the hint, a large table's records would all be shuffled by run to meet it
    return records.join(F.broadcast(first), "run_id").where(month <= F.col("first") + 12).groupBy("run_id", "iy", "ix").agg(*[F.avg(c).alias(c) for c in FIELDS])


def _squares(means: DataFrame) -> DataFrame:
    """One row per run and square with a delivered corner: its first corner ``j``, ``i`` and the values ``c0`` to ``c3`` of its corners, null where nothing was delivered."""
    value = F.struct(*FIELDS)
    near = F.array(*[F.struct((F.col("iy") - dj).alias("j"), (F.col("ix") - di).alias("i"), F.lit(k).alias("k")) for k, (dj, di) in enumerate(CORNERS)])
    rows = means.select("run_id", value.alias("value"), F.inline(near))
    return rows.groupBy("run_id", "j", "i").agg(*[F.max(F.when(F.col("k") == k, F.col("value"))).alias(f"c{k}") for k in range(4)])


def _centres(squares: DataFrame, grid: GridSpec, resolutions) -> DataFrame:
    """The target cells whose centres may lie in each square ``j``, ``i``: ``res``, ``iy``, ``ix`` and the centre ``x``, ``y``."""
    own = ["j", "i"]
    # few rows, of which each makes hundreds
    each = spread_groups(squares.select(*own), own).distinct()
    corners = each.select(*own, F.inline(F.array(*[F.struct((F.col("j") + dj).alias("cj"), (F.col("i") + di).alias("ci")) for dj, di in CORNERS])))
    lon, lat = rotated_to_geographic(grid.x0 + F.col("ci") * grid.dx, grid.y0 + F.col("cj") * grid.dy, grid.pole_lon, grid.pole_lat)
    x, y = NORTH_POLAR.forward("lon", "lat")
    at = corners.select(*own, lon.alias("lon"), lat.alias("lat")).select(*own, x.alias("x"), y.alias("y"))
    ends = [(f(c) + margin).alias(f"{c}_{end}") for c in ("x", "y") for f, margin, end in ((F.min, -BULGE, "lo"), (F.max, BULGE, "hi"))]
    box = at.groupBy(*own).agg(*ends).select("*", F.explode(F.array(*map(F.lit, resolutions))).alias("res"))
    index = lambda c, end: ((F.ceil if end == "lo" else F.floor)(F.col(f"{c}_{end}") / F.col("res") - 0.5)).cast("int")
    within = lambda c: F.when(index(c, "lo") <= index(c, "hi"), F.sequence(index(c, "lo"), index(c, "hi")))
    cells = box.select("*", F.explode(within("y")).alias("iy")).select(*own, "res", "iy", F.explode(within("x")).alias("ix"))
    centre = lambda c: (F.col(c) + 0.5) * F.col("res")
    return cells.select("*", centre("ix").alias("x"), centre("iy").alias("y"))


def polar_baseline(means: DataFrame, grid: GridSpec, resolutions=RESOLUTIONS) -> DataFrame:
    """``means`` on the rotated-pole ``grid`` interpolated to the polar grids.

    Corners without a value leave their weight to the others. Cells of which a corner with a weight lies outside ``grid`` have no row,
    nor have those without a delivered corner.
    """
    squares = reliable_checkpoint(_squares(means))
    at = rotated_index(grid, NORTH_POLAR, _centres(squares, grid, resolutions))
    at = at.where((F.floor("fx") == F.col("i")) & (F.floor("fy") == F.col("j")))
    a, b = F.col("fx") - F.col("i"), F.col("fy") - F.col("j")
    weights = [((a if di else 1 - a) * (b if dj else 1 - b)).alias(f"w{k}") for k, (dj, di) in enumerate(CORNERS)]
    inside = lambda dj, di: (F.col("j") + dj).between(0, grid.ny - 1) & (F.col("i") + di).between(0, grid.nx - 1)
    at = at.select("j", "i", "res", "iy", "ix", *weights).where(reduce(and_, [(F.col(f"w{k}") == 0) | inside(*c) for k, c in enumerate(CORNERS)]))
    # a square has one row for each run, but hundreds of target cells: those are neither sorted nor held
    at = at.join(squares.hint("shuffle_hash"), ["j", "i"])
    corners = [(F.col(f"w{k}"), F.col(f"c{k}")) for k in range(4)]
    at = at.where(reduce(or_, [(w != 0) & v.isNotNull() for w, v in corners]))

    def mean(name: str) -> Column:
        weight = sum(F.when(v[name].isNotNull(), w).otherwise(0.0) for w, v in corners)
        return F.when(weight > 0, sum(F.coalesce(w * v[name], F.lit(0.0)) for w, v in corners) / weight)

    return at.select(
        "run_id", "res", "iy", "ix", F.coalesce(mean("smb"), F.lit(NO_BALANCE)).alias("climatic_mass_balance"),
        mean("tas").alias("ice_surface_temp"), mean("pr").alias("precipitation"),
    )


def polar_baseline_build(spark: SparkSession, root: str) -> DataFrame:
    """Baseline forcing of each regional run, the mean of its first year, on polar grids from 18 km down to 300 m."""
    return polar_baseline(baseline_means(regional_records(spark, root)), region_grids(spark, root)["rot_005"])


def write_polar_baseline(spark: SparkSession, root: str, out_dir: str) -> None:
    """One baseline table per resolution (partition folders res=...)."""
    polar_baseline_build(spark, root).write.mode("overwrite").partitionBy("res").parquet(out_dir)
