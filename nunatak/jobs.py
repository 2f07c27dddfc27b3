"""Registry of the library's jobs by name, and a command-line runner.

    python -m nunatak list
    python -m nunatak run monthly_forcing_stats /data/tables /data/out/monthly [--partition-by month]
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nunatak.plans import balance, consistency, dem, ensembles, flux_report, forcing, forcing_jobs, forcing_remap, glaciers, grids, polar, regional, regional_remap, run_options, velocity
from nunatak.streaming import daily_stream, month_close

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
        "forcing_missing_report": forcing.forcing_missing_report,
        "forcing_by_year_batches": forcing_jobs.forcing_by_year_batches,
        "forcing_cells_on_grid": forcing.forcing_cells_on_grid,
        "glacier_name_catalog": dem.glacier_name_catalog,
        "dem_band_scan": dem.dem_band_scan,
        "survey_thickness": dem.survey_thickness,
        "dem_block_average": dem.dem_block_average,
        "glacier_cells": dem.glacier_cells,
        "outline_clip_fill": dem.outline_clip_fill,
        "bootfile_build": dem.bootfile_build,
        "velocity_product": velocity.velocity_product,
        "velocity_subset_blocks": velocity.velocity_subset_blocks,
        "velocity_gap_fill": velocity.velocity_gap_fill,
        "raster_band_upsert": dem.raster_band_upsert,
        "ensemble_table_clean": ensembles.ensemble_table_clean,
        "latin_hypercube_draw": ensembles.latin_hypercube_draw,
        "posterior_bootstrap": ensembles.posterior_bootstrap,
        "option_merge": ensembles.option_merge,
        "unknown_option_keys": ensembles.unknown_option_keys,
        "option_key_order": ensembles.option_key_order,
        "option_key_usage": ensembles.option_key_usage,
        "columns_to_options": ensembles.columns_to_options,
        "run_command_render": ensembles.run_command_render,
        "ensemble_run_scripts": ensembles.ensemble_run_scripts,
        "preset_option_lookup": ensembles.preset_option_lookup,
        "flux_sheet_unpivot": flux_report.flux_sheet_unpivot,
        "sector_group_totals": flux_report.sector_group_totals,
        "flux_wide_table": flux_report.flux_wide_table,
        "flux_running_total": flux_report.flux_running_total,
        "flux_year_totals": flux_report.flux_year_totals,
        "flux_sigma_band": flux_report.flux_sigma_band,
        "flux_duplicate_sectors": flux_report.flux_duplicate_sectors,
        "sector_mass_balance_report": flux_report.sector_mass_balance_report,
        "daily_forcing_ingest": forcing.daily_forcing_ingest,
        "monthly_forcing_stats": forcing.monthly_forcing_stats,
        "yearly_forcing_stats": forcing.yearly_forcing_stats,
        "forcing_time_mean": forcing.forcing_time_mean,
        "monthly_climatology": forcing.monthly_climatology,
        "daily_forcing_stream": daily_stream.daily_forcing_stream,
        "domain_series": forcing.domain_series,
        "forcing_date_select": forcing.forcing_date_select,
        "forcing_time_bounds": forcing.forcing_time_bounds,
        "regular_time_axis": forcing.regular_time_axis,
        "grid_descriptor_parse": grids.grid_descriptor_parse,
        "cell_centres_lonlat": grids.cell_centres_lonlat,
        "outline_projected_xy": dem.outline_projected_xy,
        "rotated_pole_coords": grids.rotated_pole_coords,
        "cell_corner_bounds": grids.cell_corner_bounds,
        "grid_size_at_resolution": grids.grid_size_at_resolution,
        "glacier_area_by_outline": dem.glacier_area_by_outline,
        "annual_balance": balance.annual_balance,
        "bilinear_weights": balance.bilinear_weights_job,
        "balance_remap_bilinear": balance.balance_remap_bilinear,
        "balance_forcing_build": balance.balance_forcing_build,
        "balance_time_mean": balance.balance_time_mean,
        "balance_remap_nearest": balance.balance_remap_nearest,
        "forcing_remap_bilinear": forcing_remap.forcing_remap_bilinear,
        "forcing_remap_conservative": forcing_remap.forcing_remap_conservative,
        "forcing_remap_conservative2": forcing_remap.forcing_remap_conservative2,
        "calendar_365_day": forcing.calendar_365_day,
        "climatology_tiling": forcing.climatology_tiling,
        "forcing_snapshot_days": forcing.forcing_snapshot_days,
        "temperature_forcing_yearly": forcing.temperature_forcing_yearly,
        "forcing_run_coverage": forcing.forcing_run_coverage,
        "ensemble_quarantine": ensembles.ensemble_quarantine,
        "forcing_offgrid_rows": forcing.forcing_offgrid_rows,
        "unknown_preset_choices": ensembles.unknown_preset_choices,
        "posterior_prior_overlap": ensembles.posterior_prior_overlap,
        "forcing_anomalies": forcing.forcing_anomalies,
        "balance_gap_fill": balance.balance_gap_fill,
        "velocity_error_budget": velocity.velocity_error_budget,
        "rotated_remap_weights": grids.rotated_remap_weights,
        "forcing_remap_gap_fill": forcing_remap.forcing_remap_gap_fill,
        "glacier_balance_series": glaciers.glacier_balance_series,
        "glacier_mass_budget": glaciers.glacier_mass_budget,
        "glacier_inventory_check": glaciers.glacier_inventory_check,
        "regional_forcing_build": regional.regional_forcing_build,
        "climate_forcing_build": regional.climate_forcing_build,
        "run_option_set": run_options.run_option_set,
        "unknown_run_choices": run_options.unknown_run_choices,
        "glacier_cell_fractions": dem.glacier_cell_fractions,
        "regional_remap_conservative": regional_remap.regional_remap_conservative,
        "regional_remap_conservative2": regional_remap.regional_remap_conservative2,
        "regional_smooth_fill": regional.regional_smooth_fill,
        "forcing_month_close": month_close.forcing_month_close,
        "posterior_sobol_draw": ensembles.posterior_sobol_draw,
        "forcing_tile_store": forcing_jobs.forcing_tile_store,
        "sector_flux_trends": flux_report.sector_flux_trends,
        "glacier_equilibrium_line": glaciers.glacier_equilibrium_line,
        "mass_conservation_map": consistency.mass_conservation_map,
        "regional_balance_check": consistency.regional_balance_check,
        "ensemble_till_strength": consistency.ensemble_till_strength,
        "polar_baseline_build": polar.polar_baseline_build,
}


def run_job(spark: SparkSession, name: str, root: str, out: str, partition_by: str | None = None, fmt: str = "parquet", work: str | None = None) -> None:
    """Run job ``name`` over the tables in ``root`` and write its result to ``out``.

    Jobs that keep their progress do so in the folder ``work``; run again with the same
    one, they resume. Other jobs have no use for it.
    """
    job = JOBS[name]
    resumes = work and "out" in inspect.signature(job).parameters
    df = job(spark, root, out=work) if resumes else job(spark, root)
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.save(out)
