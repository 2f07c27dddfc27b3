WITH v AS (
    SELECT iy, ix,
           CASE WHEN isnan(v_mag) THEN NULL ELSE v_mag END * 31556926.0 / 28880.0 AS v_mag,
           CASE WHEN isnan(sx) THEN NULL ELSE sx END * 31556926.0 / 28880.0 AS sx,
           CASE WHEN isnan(sy) THEN NULL ELSE sy END * 31556926.0 / 28880.0 AS sy
    FROM velocity_cells
), k AS (
    SELECT 402050.0 + 100.0 * ix AS x, 418050.0 + 100.0 * iy AS y, v_mag AS speed FROM v
), r AS (
    SELECT * FROM k, (VALUES (500), (1000), (2000), (4000)) t(res)
    WHERE x BETWEEN 450000 AND 560000 AND y BETWEEN 430000 AND 520000
)
SELECT CAST(res AS INTEGER) AS res, CAST(floor((y - 430000) / res) AS INTEGER) AS "by",
       CAST(floor((x - 450000) / res) AS INTEGER) AS bx, avg(speed) AS speed, count(speed) AS n_valid
FROM r GROUP BY ALL
