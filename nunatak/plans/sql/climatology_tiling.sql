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
), monthly AS (
    SELECT run_id, CAST(date_trunc('month', day) AS DATE) AS month, iy, ix,
           sum(climatic_mass_balance) AS climatic_mass_balance,
           avg(ice_surface_temp) AS ice_surface_temp,
           count(*) AS n_days
    FROM clean GROUP BY ALL
), clim AS (
    SELECT run_id, CAST(month(month) AS INTEGER) AS month_of_year, iy, ix,
           avg(climatic_mass_balance) AS climatic_mass_balance,
           avg(ice_surface_temp) AS ice_surface_temp,
           count(*) AS n_months
    FROM monthly GROUP BY ALL
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2008-01-01', TIMESTAMP '2107-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT c.run_id, m.month, c.iy, c.ix, c.climatic_mass_balance, c.ice_surface_temp
FROM clim c JOIN months m ON month(m.month) = c.month_of_year
