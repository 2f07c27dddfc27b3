"""Preset option sets of the model's physics choices.

Each preset is (kind, choice, pos, key, value). The values are the model's own option
names and settings and must be kept exactly as listed. Kinds are ranked by layer, the
order in which option sets are merged for a run (a higher layer wins).
"""

from __future__ import annotations

# Merge layer of each option kind: general, grid, stress balance, climate, hydrology,
# calving, scalar output, spatial output.
LAYERS = {
    "general": 0,
    "grid": 1,
    "stress_balance": 2,
    "climate": 3,
    "hydrology": 4,
    "calving": 5,
    "scalar": 6,
    "spatial": 7,
    "ocean": 5,
}

_BLATTER = [
    ("stress_balance.blatter.coarsening_factor", "4"),
    ("blatter_Mz", "17"),
    ("bp_ksp_type", "gmres"),
    ("bp_pc_type", "mg"),
    ("bp_pc_mg_levels", "3"),
    ("bp_mg_levels_ksp_type", "richardson"),
    ("bp_mg_levels_pc_type", "sor"),
    ("bp_mg_coarse_ksp_type", "gmres"),
    ("bp_mg_coarse_pc_type", "bjacobi"),
    ("bp_snes_monitor_ratio", ""),
    ("bp_ksp_monitor", ""),
    ("bp_ksp_view_singularvalues", ""),
    ("bp_snes_ksp_ew", "1"),
    ("bp_snes_ksp_ew_version", "3"),
    ("time_stepping.adaptive_ratio", "25"),
]

_HIGHER_ORDER = [
    ("options_left", ""),
    ("stress_balance.calving_front_stress_bc", ""),
    ("geometry.remove_icebergs", ""),
    ("geometry.part_grid.enabled", ""),
]

_CRU = "../data_sets/climate_forcing/climate_cru_TS31_historical_1910_2009.nc"

# (kind, choice) -> ordered (key, value) pairs.
PRESET_OPTIONS: dict[tuple[str, str], list[tuple[str, str]]] = {
    ("stress_balance", "sia"): [("stress_balance", "sia")],
    ("stress_balance", "ssa+sia"): [
        ("stress_balance", "ssa+sia"),
        *_HIGHER_ORDER,
        ("time_stepping.skip.enabled", ""),
        ("time_stepping.skip.max", "100"),
    ],
    ("stress_balance", "blatter"): [("stress_balance", "blatter"), *_HIGHER_ORDER, *_BLATTER],
    ("hydrology", "null"): [("hydrology", "null")],
    ("hydrology", "diffuse"): [("hydrology", "null"), ("hydrology_null_diffuse_till_water", "")],
    ("hydrology", "routing"): [("hydrology", "routing")],
    ("hydrology", "routing_coupled"): [("hydrology", "routing")],
    ("hydrology", "distributed"): [("hydrology", "distributed"), ("basal_yield_stress.add_transportable_water", "true")],
    ("hydrology", "distributed_coupled"): [("hydrology", "distributed"), ("basal_yield_stress.add_transportable_water", "true")],
    ("calving", "thickness_calving"): [("calving", "thickness_calving")],
    ("calving", "hayhurst_calving"): [("calving", "hayhurst_calving")],
    ("calving", "eigen_calving"): [("calving", "eigen_calving,thickness_calving")],
    ("calving", "vonmises_calving"): [("calving", "vonmises_calving,thickness_calving")],
    ("calving", "hybrid_calving"): [("calving", "eigen_calving,vonmises_calving,thickness_calving")],
    ("calving", "float_kill"): [("calving", "float_kill")],
    ("calving", "float_kill,ocean_kill"): [("calving", "float_kill,ocean_kill")],
    ("calving", "vonmises_calving,ocean_kill"): [("calving", "vonmises_calving,ocean_kill")],
    ("calving", "eigen_calving,ocean_kill"): [("calving", "eigen_calving,ocean_kill")],
    ("climate", "elevation_lapse"): [
        ("surface", "elevation"),
        ("ice_surface_temp", "0,-15,-100,5000"),
        ("climatic_mass_balance", "-6.,2.5,0,1000,2500"),
    ],
    ("climate", "given"): [("surface", "given")],
    ("climate", "given_flux"): [("surface", "given,forcing")],
    ("climate", "degree_day"): [
        ("atmosphere", "given,lapse_rate"),
        ("surface.pdd.factor_ice", repr(10.5 / 910)),
        ("surface.pdd.factor_snow", repr(4.0 / 910)),
        ("surface.pdd.std_dev", "4.23"),
        ("atmosphere_given_file", _CRU),
        ("temp_lapse_rate", "6"),
        ("atmosphere_lapse_rate_file", _CRU),
        ("surface", "pdd"),
    ],
    ("ocean", "const"): [("ocean", "constant")],
}

# Extra item appended to the calving list when frontal melt is switched on.
FRONTAL_MELT_SUFFIX = ",frontal_melt"

# Choices used when a run does not name one.
DEFAULT_CHOICES = {"stress_balance": "ssa+sia", "hydrology": "diffuse", "calving": "float_kill", "ocean": "const"}


def preset_rows() -> list[tuple[str, str, int, int, str, str]]:
    """Rows (kind, choice, layer, pos, key, value) of every preset."""
    out = []
    for (kind, choice), items in PRESET_OPTIONS.items():
        for pos, (k, v) in enumerate(items):
            out.append((kind, choice, LAYERS[kind], pos, k, v))
    return out
