WITH v AS (
    SELECT iy, ix,
           CASE WHEN isnan(v_mag) THEN NULL ELSE v_mag END * 31556926.0 / 28880.0 AS v_mag,
           CASE WHEN isnan(sx) THEN NULL ELSE sx END * 31556926.0 / 28880.0 AS sx,
           CASE WHEN isnan(sy) THEN NULL ELSE sy END * 31556926.0 / 28880.0 AS sy
    FROM velocity_cells
), r AS (SELECT *, sqrt(sx * sx + sy * sy) AS sigma FROM v, (VALUES (500), (1000), (2000), (4000)) t(res)),
b AS (
    SELECT CAST(res AS INTEGER) AS res,
           CAST(floor(iy / (res // 100)) AS INTEGER) AS "by", CAST(floor(ix / (res // 100)) AS INTEGER) AS bx,
           count(v_mag) AS n_valid, avg(v_mag) AS speed, avg(sigma) AS speed_sigma, stddev_samp(v_mag) AS speed_scatter
    FROM r GROUP BY ALL
)
SELECT res, "by", bx, n_valid, speed, speed_sigma, speed_scatter,
       sqrt(speed_sigma * speed_sigma + coalesce(speed_scatter, 0.0) * coalesce(speed_scatter, 0.0)) AS speed_error
FROM b
