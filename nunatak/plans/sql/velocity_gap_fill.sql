WITH c AS (
    SELECT iy, ix, max(CASE WHEN isnan(v_mag) THEN NULL ELSE v_mag END) AS v FROM velocity_cells GROUP BY iy, ix
), offs AS (SELECT * FROM (VALUES (1, 0), (-1, 0), (0, 1), (0, -1)) t(dy, dx)
), s0 AS (SELECT iy, ix, v IS NULL AS miss, v FROM c), s1 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s0 p CROSS JOIN offs o LEFT JOIN s0 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s2 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s1 p CROSS JOIN offs o LEFT JOIN s1 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s3 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s2 p CROSS JOIN offs o LEFT JOIN s2 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s4 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s3 p CROSS JOIN offs o LEFT JOIN s3 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s5 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s4 p CROSS JOIN offs o LEFT JOIN s4 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s6 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s5 p CROSS JOIN offs o LEFT JOIN s5 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s7 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s6 p CROSS JOIN offs o LEFT JOIN s6 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s8 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s7 p CROSS JOIN offs o LEFT JOIN s7 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s9 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s8 p CROSS JOIN offs o LEFT JOIN s8 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s10 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s9 p CROSS JOIN offs o LEFT JOIN s9 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s11 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s10 p CROSS JOIN offs o LEFT JOIN s10 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s12 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s11 p CROSS JOIN offs o LEFT JOIN s11 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s13 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s12 p CROSS JOIN offs o LEFT JOIN s12 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s14 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s13 p CROSS JOIN offs o LEFT JOIN s13 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s15 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s14 p CROSS JOIN offs o LEFT JOIN s14 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s16 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s15 p CROSS JOIN offs o LEFT JOIN s15 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s17 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s16 p CROSS JOIN offs o LEFT JOIN s16 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s18 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s17 p CROSS JOIN offs o LEFT JOIN s17 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s19 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s18 p CROSS JOIN offs o LEFT JOIN s18 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
), s20 AS (
    SELECT p.iy, p.ix, p.miss, CASE WHEN p.miss AND count(n.v) > 0 THEN avg(n.v) ELSE any_value(p.v) END AS v
    FROM s19 p CROSS JOIN offs o LEFT JOIN s19 n ON n.iy = p.iy + o.dy AND n.ix = p.ix + o.dx
    GROUP BY p.iy, p.ix, p.miss
)
SELECT iy, ix, v AS v_mag, miss AS filled FROM s20
