WITH t AS (SELECT DISTINCT run_id, "time" FROM daily_fields),
r AS (
    SELECT run_id, "time",
           CAST(row_number() OVER (PARTITION BY run_id ORDER BY "time") - 1 AS INTEGER) AS record_index,
           DATE '1970-01-01' + CAST(floor(epoch_us(min("time") OVER (PARTITION BY run_id)) / 86400000000) AS INTEGER) AS first_day
    FROM t
)
SELECT run_id, "time", record_index, first_day + record_index AS new_day,
       CAST((first_day + record_index) - DATE '1980-01-01' AS INTEGER) AS days_since
FROM r
