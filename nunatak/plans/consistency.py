"""Checks of the model's inputs against each other and against measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nunatak.model import FINE_100, ICE_DENSITY, SRC_500
from nunatak.operators.flux import running_total
from nunatak.plans.balance import annual_balance, season_values
from nunatak.plans.dem import band_table, survey_thickness_from
from nunatak.plans.ensembles import ensemble_table_clean
from nunatak.plans.grids import region_grids, rotated_source_index
from nunatak.plans.regional import regional_records
from nunatak.plans.velocity import scale_vars
from nunatak.session import reliable_checkpoint
from nunatak.sources.tables import read_table

BALANCE_YEARS = (2005, 2010)
#: Months of each season; October to December belong to the winter of the next year.
SEASONS = {"winter": (10, 11, 12, 1, 2, 3, 4), "summer": (5, 6, 7, 8, 9)}
CELL = ["iy", "ix"]


def _blocks():
    """The 500 m cell of a 100 m cell."""
    return [F.floor(F.col(c) * FINE_100.dx / SRC_500.dx).cast("int").alias(c) for c in CELL]


def flux_divergence(cells: DataFrame, spacing: float) -> DataFrame:
    """``cells`` with, in place of their flux ``fx``, ``fy``, its ``divergence``: the central differences, null unless all four neighbours have one.

    Every cell sends its flux to its neighbours, so that one aggregation does for four joins. Other columns must not hold arrays or maps.
    """
    own = [c for c in cells.columns if c not in (*CELL, "fx", "fy")]
    near = F.array(*[
        F.struct((F.col("iy") + dy).alias("iy"), (F.col("ix") + dx).alias("ix"), flux.cast("double").alias("flux"), F.lit(dy == dx == 0).alias("self"))
        for dy, dx, flux in ((0, 0, F.lit(None)), (0, -1, F.col("fx")), (0, 1, -F.col("fx")), (-1, 0, F.col("fy")), (1, 0, -F.col("fy")))
    ])
    sent = cells.select(*own, F.inline(near))
    kept = [F.max(F.when(F.col("self"), F.col(c))).alias(c) for c in own]
    total = F.when(F.count("flux") == 4, F.sum("flux") / (2 * spacing)).alias("divergence")
    return sent.groupBy(*CELL).agg(*kept, total, F.max("self").alias("self")).where("self").drop("self")


def mass_conservation_map(spark: SparkSession, root: str) -> DataFrame:
    """Whether ice flow and surface balance explain the observed elevation change of each 500 m cell, in metres of ice a year.

    The residual is what they leave unexplained: errors of the bed, the velocities or the balance.
    """
    wide = band_table(read_table(spark, root, "dem_cells"), ["topg", "usurf_2004", "usurf_2010"])
    thickness = survey_thickness_from(wide, [2010]).groupBy(*_blocks()).agg(F.avg("thk").alias("thickness")).where("thickness is not null")
    change = wide.groupBy(*_blocks()).agg(F.avg((F.col("usurf_2010") - F.col("usurf_2004")) / 6).alias("observed_change"))
    speed = scale_vars(read_table(spark, root, "velocity_cells").select(*CELL, "vx", "vy"), ["vx", "vy"])
    speed = speed.groupBy(*_blocks()).agg(F.avg("vx").alias("u"), F.avg("vy").alias("v"))
    flux = lambda c: F.when(F.col("thickness") == 0, 0.0).otherwise(F.col("thickness") * F.col(c))
    flow = flux_divergence(thickness.join(speed, CELL, "left").select(*CELL, "thickness", flux("u").alias("fx"), flux("v").alias("fy")), SRC_500.dx)
    first, last = BALANCE_YEARS
    value = F.col("climatic_mass_balance")
    balance = annual_balance(spark, root).where(F.col("year").between(first, last)).groupBy(*CELL).agg(
        F.when(F.count(value) == last - first + 1, F.avg(value) / ICE_DENSITY).alias("surface_balance")
    )
    out = flow.join(balance, CELL, "left").join(change, CELL, "left")
    residual = F.col("observed_change") - F.col("surface_balance") + F.col("divergence")
    return out.select(*CELL, "thickness", "divergence", "surface_balance", "observed_change", residual.alias("residual"))


def regional_seasons(records: DataFrame) -> DataFrame:
    """Summed balance ``modelled`` per run, year, season and cell of the regional model, where every month of the season has one."""
    months = records.groupBy("run_id", (F.col("year") + (F.col("month") >= 10).cast("int")).alias("year"), *CELL).agg(
        *[F.avg(F.when(F.col("month") == m, F.col("smb"))).alias(f"m{m}") for m in range(1, 13)]
    )
    sums = F.array(*[F.struct(F.lit(s).alias("season"), sum((F.col(f"m{m}") for m in ms[1:]), F.col(f"m{ms[0]}")).alias("modelled")) for s, ms in SEASONS.items()])
    return months.select("run_id", "year", *CELL, F.inline(sums)).where("modelled is not null")


def regional_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Bias and scatter of the regional model's winter and summer balance against the measured one, per run and year.

    Measured 500 m cells count for the model cell nearest to them.
    """
    measured = season_values(read_table(spark, root, "seasonal_balance")).groupBy("year", "season", *CELL).agg(F.avg("v").alias("v")).where("v is not null")
    at = rotated_source_index(region_grids(spark, root)["rot_005"], SRC_500, measured.select(*CELL).distinct())
    at = at.select(*CELL, F.round("fy").cast("int").alias("to_iy"), F.round("fx").cast("int").alias("to_ix"))
    nearest = measured.join(at, CELL).groupBy("year", "season", F.col("to_iy").alias("iy"), F.col("to_ix").alias("ix")).agg(F.avg("v").alias("measured"))
    both = regional_seasons(regional_records(spark, root)).join(nearest, ["year", "season", *CELL])
    error = F.col("modelled") - F.col("measured")
    return both.groupBy("run_id", "year", "season").agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg("measured").alias("measured"), F.avg("modelled").alias("modelled"),
        F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def till_strength(runs: DataFrame, beds: DataFrame) -> DataFrame:
    """Mean friction angle that each of ``runs`` gives the elevations ``bed`` of ``beds``, and the shares at its lower and upper limit.

    The angle is linear between z_min and z_max, so counts and sums of the elevations below these two are enough.
    They come from running totals over all elevations in order; no run is joined with cells.
    """
    beds = reliable_checkpoint(beds.groupBy("bed").agg(F.count(F.lit(1)).alias("n")))
    cells = beds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # at equal elevations: the totals below z_max, then the beds, then the totals up to z_min
    steps = beds.select(F.col("bed").alias("z"), F.lit(1).alias("turn"), F.col("n").cast("double").alias("n"), (F.col("bed") * F.col("n")).alias("sum"))
    limits = runs.select(F.inline(F.array(*[F.struct(F.col(c).alias("z"), F.lit(turn).alias("turn")) for c, turn in (("z_max", 0), ("z_min", 2))])))
    limits = limits.where("z is not null").distinct().select("z", "turn", F.lit(0.0).alias("n"), F.lit(0.0).alias("sum"))
    totals = reliable_checkpoint(running_total(steps.union(limits), None, ["z", "turn"], ["n", "sum"]).where("turn != 1"))
    side = lambda turn, z, name: totals.where(F.col("turn") == turn).select(F.col("z").alias(z), F.col("cum_n").alias(f"n_{name}"), F.col("cum_sum").alias(f"sum_{name}"))
    found = runs.join(side(2, "z_min", "low"), "z_min", "left").join(side(0, "z_max", "below"), "z_max", "left")
    between = F.col("n_below") - F.col("n_low")
    rise = (F.col("sum_below") - F.col("sum_low") - F.col("z_min") * between) / (F.col("z_max") - F.col("z_min"))
    rise = F.greatest(F.lit(0.0), F.least(between, rise))  # rounding must not lead beyond the limits
    mean = F.col("phi_min") + (F.col("phi_max") - F.col("phi_min")) * (rise + cells - F.col("n_below")) / cells
    known = F.lit(cells > 0) & (F.col("z_min") < F.col("z_max"))
    return found.select(
        "run_id", F.lit(cells).cast("long").alias("n_cells"), F.when(known, mean).alias("mean_phi"),
        F.when(known, F.col("n_low") / cells).alias("share_low"), F.when(known, (cells - F.col("n_below")) / cells).alias("share_high"),
    )


def ensemble_till_strength(spark: SparkSession, root: str) -> DataFrame:
    """How strong each ensemble run makes the bed under the ice of 2010, to spot runs whose bed is weak or strong nearly everywhere."""
    ice = survey_thickness_from(band_table(read_table(spark, root, "dem_cells"), ["topg", "usurf_2010"]), [2010]).where("thk > 0")
    runs = ensemble_table_clean(spark, root).select("run_id", "z_min", "z_max", "phi_min", "phi_max")
    return till_strength(runs, ice.select(F.col("topg").alias("bed")))
