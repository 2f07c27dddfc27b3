WITH raw AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) AS day
    FROM daily_fields
    WHERE iy BETWEEN 0 AND 239 AND ix BETWEEN 0 AND 299
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, day, iy, ix
        ORDER BY ingest_ts DESC, src_file DESC, tas DESC NULLS LAST, gld DESC NULLS LAST) AS rn
    FROM raw
), clean AS (
    SELECT run_id, day, CAST(year(day) AS INTEGER) AS year, iy, ix,
           CASE WHEN tas IS NULL OR isnan(tas) OR tas >= 1e19 THEN 273.15 ELSE tas END AS ice_surface_temp,
           CASE WHEN gld IS NULL OR isnan(gld) THEN 0.0 ELSE gld END AS climatic_mass_balance
    FROM ranked WHERE rn = 1
)
SELECT run_id, day, year, iy, ix, ice_surface_temp, climatic_mass_balance FROM clean
