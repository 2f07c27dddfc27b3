WITH r AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) AS day FROM daily_fields
), redelivered AS (
    SELECT run_id, count(*) AS n FROM (
        SELECT run_id, day, iy, ix FROM r GROUP BY ALL HAVING count(DISTINCT ingest_ts) > 1
    ) GROUP BY run_id
), distinct_rows AS (
    SELECT run_id, count(*) AS n FROM (SELECT DISTINCT * FROM daily_fields) GROUP BY run_id
)
SELECT r.run_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT (iy, ix)) AS n_cells, count(DISTINCT (day, iy, ix)) AS n_cell_days,
       count(*) AS n_rows, count(*) - any_value(dr.n) AS n_exact_repeats,
       coalesce(any_value(rd.n), 0) AS n_redelivered
FROM r LEFT JOIN distinct_rows dr USING (run_id) LEFT JOIN redelivered rd USING (run_id)
GROUP BY r.run_id
