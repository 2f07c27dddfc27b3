"""nunatak: gridded climate-forcing, elevation, mass-balance and ensemble jobs on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; the ``plans`` package wires them into whole jobs that read a folder of
Parquet tables.
"""

__version__ = "0.1.0"
