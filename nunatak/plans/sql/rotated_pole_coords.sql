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
), g AS (SELECT * FROM grids WHERE grid_id = 'rot_005'), c AS (
    SELECT unnest(range(nx * ny)) AS i, nx, x0, dx, y0, dy, radians(pole_lon) AS pl, radians(pole_lat) AS pp FROM g
), r AS (
    SELECT CAST(i // nx AS INTEGER) AS iy, CAST(i % nx AS INTEGER) AS ix, x0 + (i % nx) * dx AS rlon, y0 + (i // nx) * dy AS rlat, pl, pp FROM c
), ab AS (
    SELECT *, -sin(pp) * cos(radians(rlon)) * cos(radians(rlat)) + cos(pp) * sin(radians(rlat)) AS a,
              sin(radians(rlon)) * cos(radians(rlat)) AS b FROM r
), ll AS (
    SELECT iy, ix, rlon, rlat,
           degrees(atan2(sin(pl) * a - cos(pl) * b, cos(pl) * a + sin(pl) * b)) AS lon0,
           degrees(asin(cos(pp) * cos(radians(rlat)) * cos(radians(rlon)) + sin(pp) * sin(radians(rlat)))) AS lat
    FROM ab
)
SELECT iy, ix, rlon, rlat, lon0 - ceil((lon0 - 180.0) / 360.0) * 360.0 AS lon, lat FROM ll
