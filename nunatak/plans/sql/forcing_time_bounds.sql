WITH d AS (
    SELECT DISTINCT run_id, DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) AS day
    FROM daily_fields
), r AS (
    SELECT run_id, day,
           CAST(row_number() OVER (PARTITION BY run_id ORDER BY day) - 1 AS INTEGER) AS record_index,
           make_date(CAST(year(min(day) OVER (PARTITION BY run_id)) AS INTEGER), 1, 1) AS start
    FROM d
)
SELECT run_id, day, record_index, start + record_index AS time_lo, start + record_index + 1 AS time_hi FROM r
