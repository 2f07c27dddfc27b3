WITH b AS (
    SELECT iy, ix, lower(trim(band)) AS band,
           CASE WHEN CAST(elev AS DOUBLE) >= 1e38 OR isnan(elev) THEN NULL ELSE CAST(elev AS DOUBLE) END AS v
    FROM dem_cells
), wide AS (
    SELECT iy, ix,
           max(v) FILTER (WHERE band = 'topg') AS topg,
           max(v) FILTER (WHERE band = 'usurf_1986') AS usurf_1986,
           max(v) FILTER (WHERE band = 'usurf_1997') AS usurf_1997,
           max(v) FILTER (WHERE band = 'usurf_2004') AS usurf_2004,
           max(v) FILTER (WHERE band = 'usurf_2010') AS usurf_2010,
           bool_or(band = 'topg') AS has_topg
    FROM b GROUP BY iy, ix
), v0 AS (
    SELECT poly_id, ring_id, seq, lon, lat,
           lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM glacier_outlines WINDOW w AS (PARTITION BY poly_id, ring_id ORDER BY seq)
), v1 AS (
    SELECT poly_id, ring_id, seq, lon, lat FROM v0 WHERE plon IS NULL OR NOT (lon = plon AND lat = plat)
), v2 AS (
    SELECT *, first_value(lon) OVER w AS flon, first_value(lat) OVER w AS flat,
           row_number() OVER w AS rn, count(*) OVER (PARTITION BY poly_id, ring_id) AS cnt
    FROM v1 WINDOW w AS (PARTITION BY poly_id, ring_id ORDER BY seq)
), ring AS (
    SELECT poly_id, ring_id, seq, lon, lat FROM v2 WHERE NOT (rn = cnt AND rn > 1 AND lon = flon AND lat = flat)
), proj AS (
    SELECT poly_id, ring_id, seq,
           11616778.382258004 * pow(tan(pi() / 4 - radians(lat) / 2)
               / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.08181919104281579 / 2),
               0.9063338008475187) AS rho,
           0.9063338008475187 * radians(lon + 19.0) AS theta
    FROM ring
), pxy AS (
    SELECT poly_id, ring_id, seq, 500000.0 + rho * sin(theta) AS x, 500000.0 + 2982044.2731678737 - rho * cos(theta) AS y FROM proj
), edges AS (
    SELECT poly_id, x AS px, y AS py,
           coalesce(lead(x) OVER w, first_value(x) OVER w) AS qx,
           coalesce(lead(y) OVER w, first_value(y) OVER w) AS qy
    FROM pxy WINDOW w AS (PARTITION BY poly_id, ring_id ORDER BY seq)
), cells AS (
    SELECT DISTINCT iy, ix, 402050.0 + 100.0 * ix AS cx, 418050.0 + 100.0 * iy AS cy FROM dem_cells
), inside AS (
    SELECT e.poly_id, c.iy, c.ix
    FROM cells c JOIN edges e
      ON ((e.py > c.cy) <> (e.qy > c.cy))
     AND c.cx < (e.qx - e.px) * (c.cy - e.py) / (e.qy - e.py) + e.px
    GROUP BY ALL HAVING count(*) % 2 = 1
), anyin AS (SELECT DISTINCT iy, ix, true AS ins FROM inside), src AS (
    SELECT b.*, a.ins FROM b LEFT JOIN anyin a USING (iy, ix) WHERE band IN ('topg', 'usurf_2010')
), r AS (SELECT * FROM src, (VALUES (500), (1000), (2000), (4000)) t(res)), blocks AS (
    SELECT CAST(res AS INTEGER) AS res,
           CAST(floor(iy / (res // 100)) AS INTEGER) AS "by", CAST(floor(ix / (res // 100)) AS INTEGER) AS bx,
           avg(v) FILTER (WHERE band = 'topg') AS topg,
           coalesce(avg(v) FILTER (WHERE band = 'usurf_2010' AND ins), 0.0) AS usurf
    FROM r GROUP BY ALL
), t AS (
    SELECT *, CASE WHEN topg IS NULL THEN NULL WHEN usurf - topg < 0 OR usurf <= 0 THEN 0.0 ELSE usurf - topg END AS thk FROM blocks
)
SELECT res, "by", bx, topg, usurf, thk, CASE WHEN thk > 0 THEN 1.0 ELSE thk END AS ice_extent, 1 AS ftt_mask FROM t
