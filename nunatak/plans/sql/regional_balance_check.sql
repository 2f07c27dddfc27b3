WITH s AS (
    SELECT grid_id, line_no,
           regexp_extract(line, '^\s*([^=#\s][^=]*?)\s*=\s*(.*?)\s*$', 1) AS key,
           regexp_extract(line, '^\s*([^=#\s][^=]*?)\s*=\s*(.*?)\s*$', 2) AS raw
    FROM grid_lines
    WHERE NOT starts_with(trim(line), '#') AND trim(line) <> ''
      AND regexp_matches(line, '^\s*([^=#\s][^=]*?)\s*=\s*(.*?)\s*$')
), kv AS (
    SELECT grid_id, line_no, key,
           regexp_replace(trim(regexp_replace(trim(raw), ',\s*$', '')), '^"(.*)"$', '\1') AS value
    FROM s
), grids AS (
    SELECT grid_id,
           arg_max(value, line_no) FILTER (WHERE key = 'gridtype') AS gridtype,
           CAST(TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'xsize')) AS DOUBLE) AS INTEGER) AS nx,
           CAST(TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'ysize')) AS DOUBLE) AS INTEGER) AS ny,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'xfirst')) AS DOUBLE) AS x0,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'xinc')) AS DOUBLE) AS dx,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'yfirst')) AS DOUBLE) AS y0,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'yinc')) AS DOUBLE) AS dy,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'latitude_of_projection_origin')) AS DOUBLE) AS lat_origin,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'longitude_of_central_meridian')) AS DOUBLE) AS lon_central,
           list_transform(string_split(arg_max(value, line_no) FILTER (WHERE key = 'standard_parallel'), ','),
                          lambda p: TRY_CAST(trim(p) AS DOUBLE)) AS standard_parallels,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'grid_north_pole_longitude')) AS DOUBLE) AS pole_lon,
           TRY_CAST(trim(arg_max(value, line_no) FILTER (WHERE key = 'grid_north_pole_latitude')) AS DOUBLE) AS pole_lat
    FROM kv GROUP BY grid_id
), g AS (SELECT * FROM grids WHERE grid_id = 'rot_005'), seasonal AS (
    SELECT CAST(trim(year_code) AS INTEGER) + CASE WHEN CAST(trim(year_code) AS INTEGER) > 50 THEN 1900 ELSE 2000 END AS year,
           lower(trim(season)) AS season, iy, ix, avg(CAST(b AS DOUBLE) * 910) AS v
    FROM seasonal_balance WHERE NOT isnan(b) AND CAST(b AS DOUBLE) < 1e20 GROUP BY ALL
), centre AS (
    SELECT DISTINCT iy, ix, 402250.0 + 500 * ix - 500000.0 AS px, 2982044.2731678737 - (418250.0 + 500 * iy - 500000.0) AS py FROM seasonal
), conformal AS (
    SELECT iy, ix, radians(-19.0) + atan2(px, py) / 0.9063338008475187 AS lam,
           pi() / 2 - 2 * atan(pow(sqrt(px * px + py * py) / 11616778.382258004, 1.1033462495439246)) AS chi FROM centre
), geographic AS (
    SELECT iy, ix, lam - radians(pole_lon) AS lam, radians(pole_lat) AS pp, g.x0, g.dx, g.y0, g.dy,
           chi + radians(0.0033565514853511427 * sin(2 * chi) + 6.5718727752939625e-06 * sin(4 * chi)
                         + 1.764564364678164e-08 * sin(6 * chi) + 5.3284785490533986e-11 * sin(8 * chi)) * 180 / pi() AS phi
    FROM conformal, g
), nearest AS (
    SELECT iy, ix,
           CAST(round((degrees(asin(cos(phi) * cos(pp) * cos(lam) + sin(phi) * sin(pp))) - y0) / dy) AS INTEGER) AS ry,
           CAST(round((degrees(atan2(-sin(lam) * cos(phi), sin(phi) * cos(pp) - cos(phi) * sin(pp) * cos(lam))) - x0) / dx) AS INTEGER) AS rx
    FROM geographic
), measured AS (
    SELECT year, season, ry AS iy, rx AS ix, avg(v) AS measured FROM seasonal JOIN nearest USING (iy, ix) GROUP BY ALL
), modelled AS (
    SELECT run_id, year + CASE WHEN month >= 10 THEN 1 ELSE 0 END AS year, CASE WHEN month BETWEEN 5 AND 9 THEN 'summer' ELSE 'winter' END AS season,
           iy, ix, sum(smb) AS modelled
    FROM regional_fields WHERE mask <> 0 AND NOT isnan(smb) AND smb <> -9999 GROUP BY ALL
    HAVING count(DISTINCT month) = CASE WHEN any_value(month) BETWEEN 5 AND 9 THEN 5 ELSE 7 END
)
SELECT run_id, CAST(year AS INTEGER) AS year, season, count(*) AS n_cells, avg(measured) AS measured, avg(modelled) AS modelled,
       avg(modelled - measured) AS bias, sqrt(avg(pow(modelled - measured, 2))) AS rmse
FROM modelled JOIN measured USING (year, season, iy, ix) GROUP BY run_id, year, season
