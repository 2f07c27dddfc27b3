"""Grids of the ice-cap products and physical constants.

All grids share the Lambert conformal conic projection of the region (see
``functions.projection.ICECAP_LCC``); x0/y0 are first cell centres in metres.
"""

from __future__ import annotations

from nunatak.sources.descriptors import GridSpec

_LCC = dict(lat_origin=65.0, lon_central=-19.0, standard_parallels=(64.25, 65.75))

# Elevation, velocity and model grid at 100 m.
FINE_100 = GridSpec("fine_100", "projection", 2500, 2000, 402050.0, 100.0, 418050.0, 100.0, **_LCC)
# Model grid at 1 km, target of the forcing remaps.
FINE_1000 = GridSpec("fine_1000", "projection", 250, 200, 402500.0, 1000.0, 418500.0, 1000.0, **_LCC)
# Seasonal balance rasters at 500 m.
SRC_500 = GridSpec("src_500", "projection", 500, 400, 402250.0, 500.0, 418250.0, 500.0, **_LCC)
# Weather-model grid at 2.5 km of the daily forcing.
WRF_2500 = GridSpec("wrf_2500", "projection", 300, 240, 126250.0, 2500.0, 201250.0, 2500.0, **_LCC)

# Density of ice (kg m-3): metres of ice to kg m-2.
ICE_DENSITY = 910.0
# Velocity product: raw unit to metres per year.
VELOCITY_MULTIPLY = 31556926.0
VELOCITY_DIVIDE = 28880.0
# Thickness above this is treated as a bad surface (both thickness and surface to 0).
MAX_THICKNESS = 4000.0
# Elevation values at or above this are the raster's nodata.
DEM_NODATA_AT = 1e38
# Seasonal balance values at or above this are the fill value.
BALANCE_FILL_AT = 1e20

SURVEY_YEARS = [1986, 1997, 2004, 2010]
DEM_BANDS = ["topg", *[f"usurf_{y}" for y in SURVEY_YEARS]]
RESOLUTIONS = [500, 1000, 2000, 4000]
