WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, "time", iy, ix ORDER BY ingest_ts DESC, src_file DESC, tas DESC NULLS LAST) AS rn
    FROM daily_fields
), shifted AS (
    SELECT run_id, iy, ix, tas,
           DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) - 1 AS sday
    FROM ranked WHERE rn = 1
), valid AS (
    SELECT run_id, CAST(year(sday) AS INTEGER) AS year, iy, ix,
           CASE WHEN tas IS NULL OR isnan(tas) OR tas >= 1e19 THEN NULL ELSE tas END AS t
    FROM shifted WHERE sday BETWEEN DATE '1997-01-01' AND DATE '2015-01-01'
)
SELECT run_id, year, iy, ix, avg(t) AS tas_mean, count(t) AS n_valid FROM valid GROUP BY ALL
