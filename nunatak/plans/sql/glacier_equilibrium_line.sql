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
    SELECT DISTINCT iy, ix, 402250.0 + 500.0 * ix AS cx, 418250.0 + 500.0 * iy AS cy FROM seasonal_balance
), inside AS (
    SELECT e.poly_id, c.iy, c.ix
    FROM cells c JOIN edges e
      ON ((e.py > c.cy) <> (e.qy > c.cy))
     AND c.cx < (e.qx - e.px) * (c.cy - e.py) / (e.qy - e.py) + e.px
    GROUP BY ALL HAVING count(*) % 2 = 1
), s AS (
    SELECT CASE WHEN CAST(trim(year_code) AS INTEGER) > 50 THEN 1900 + CAST(trim(year_code) AS INTEGER)
                ELSE 2000 + CAST(trim(year_code) AS INTEGER) END AS year,
           lower(trim(season)) AS season, iy, ix,
           CASE WHEN CAST(b AS DOUBLE) >= 1e20 OR isnan(b) THEN NULL ELSE CAST(b AS DOUBLE) * 910.0 END AS v
    FROM seasonal_balance
), g AS (
    SELECT CAST(year AS INTEGER) AS year, iy, ix,
           avg(v) FILTER (WHERE season = 'winter') AS w, avg(v) FILTER (WHERE season = 'summer') AS su,
           count(*) FILTER (WHERE season = 'winter') AS nw, count(*) FILTER (WHERE season = 'summer') AS ns
    FROM s GROUP BY ALL
), annual AS (
    SELECT year, iy, ix, w + su AS climatic_mass_balance FROM g WHERE nw > 0 AND ns > 0
), surface AS (
    SELECT CAST(floor(iy / 5) AS INTEGER) AS iy, CAST(floor(ix / 5) AS INTEGER) AS ix, avg(CAST(elev AS DOUBLE)) AS z
    FROM dem_cells WHERE lower(trim(band)) = 'usurf_2010' AND NOT isnan(elev) AND elev < 1e38 GROUP BY 1, 2
), line AS (
    SELECT poly_id, year, count(*) AS n_cells,
           CASE WHEN min(z) < max(z) THEN covar_pop(climatic_mass_balance, z) / var_pop(z) END AS gradient,
           avg(z) AS mean_z, avg(climatic_mass_balance) AS mean_b,
           avg(CASE WHEN climatic_mass_balance > 0 THEN 1.0 ELSE 0.0 END) AS accumulation_share
    FROM inside JOIN annual USING (iy, ix) JOIN surface USING (iy, ix)
    WHERE climatic_mass_balance IS NOT NULL GROUP BY poly_id, year
)
SELECT poly_id, year, n_cells, gradient, CASE WHEN gradient <> 0 THEN mean_z - mean_b / gradient END AS ela, accumulation_share FROM line
