WITH d AS (
    SELECT DISTINCT DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) AS day FROM daily_fields
), e AS (
    SELECT day,
           CASE WHEN month(day) = 2 AND day(day) = 29 THEN NULL
                ELSE CAST(365 * (year(day) - 1980)
                          + list_extract([0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334], month(day))
                          + day(day) - 1 AS INTEGER) END AS days_365
    FROM d
)
SELECT day, days_365, CAST(day - DATE '1980-01-01' AS INTEGER) AS days_gregorian,
       CASE WHEN days_365 IS NULL THEN NULL ELSE day END AS decoded
FROM e
