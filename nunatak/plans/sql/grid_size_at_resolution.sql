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
)
SELECT CAST(res AS INTEGER) AS res, CAST(trunc(nx / (res / 500.0)) AS INTEGER) AS nx, CAST(trunc(ny / (res / 500.0)) AS INTEGER) AS ny,
       x0 - dx / 2 + res / 2.0 AS x0, y0 - dy / 2 + res / 2.0 AS y0
FROM grids, (VALUES (500), (1000), (2000), (4000)) t(res) WHERE grid_id = 'src_500'
