WITH v0 AS (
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
), pall AS (
    SELECT poly_id, ring_id, seq,
           11616778.382258004 * pow(tan(pi() / 4 - radians(lat) / 2)
               / pow((1 - 0.08181919104281579 * sin(radians(lat))) / (1 + 0.08181919104281579 * sin(radians(lat))), 0.08181919104281579 / 2),
               0.9063338008475187) AS rho,
           0.9063338008475187 * radians(lon + 19.0) AS theta
    FROM glacier_outlines
), xy AS (
    SELECT poly_id, ring_id, seq, 500000.0 + rho * sin(theta) AS x, 500000.0 + 2982044.2731678737 - rho * cos(theta) AS y FROM pall
), names AS (
    SELECT poly_id, min(nfc_normalize(regexp_replace(trim(name), '\s+', ' ', 'g'))) AS name FROM glacier_outlines GROUP BY poly_id
), counts AS (
    SELECT poly_id, count(DISTINCT ring_id) AS n_rings, count(*) AS n_vertices FROM ring GROUP BY poly_id
), box AS (
    SELECT poly_id, min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax FROM xy GROUP BY poly_id
)
SELECT poly_id, name, n_rings, n_vertices, xmin, xmax, ymin, ymax FROM names JOIN counts USING (poly_id) JOIN box USING (poly_id)
