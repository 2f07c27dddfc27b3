WITH s AS (
    SELECT CASE WHEN CAST(trim(year_code) AS INTEGER) > 50 THEN 1900 + CAST(trim(year_code) AS INTEGER)
                ELSE 2000 + CAST(trim(year_code) AS INTEGER) END AS year,
           lower(trim(season)) AS season, iy, ix,
           CASE WHEN CAST(b AS DOUBLE) >= 1e20 OR isnan(b) THEN NULL ELSE CAST(b AS DOUBLE) * 910.0 END AS v
    FROM seasonal_balance
), g AS (
    SELECT CAST(year AS INTEGER) AS year, iy, ix,
           avg(v) FILTER (WHERE season = 'winter') AS w, avg(v) FILTER (WHERE season = 'summer') AS su,
           count(*) FILTER (WHERE season = 'winter') AS nw, count(*) FILTER (WHERE season = 'summer') AS ns
    FROM s GROUP BY ALL
), annual AS (
    SELECT year, iy, ix, w + su AS climatic_mass_balance FROM g WHERE nw > 0 AND ns > 0
)
SELECT * FROM annual
