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
), c AS (
    SELECT grid_id, unnest(range(nx * ny)) AS i, nx, x0, dx, y0, dy FROM grids WHERE gridtype = 'projection'
), xy AS (
    SELECT grid_id, CAST(i // nx AS INTEGER) AS iy, CAST(i % nx AS INTEGER) AS ix, x0 + (i % nx) * dx AS x, y0 + (i // nx) * dy AS y FROM c
), inv AS (
    SELECT *, x - 500000.0 AS px, 2982044.2731678737 - (y - 500000.0) AS py FROM xy
), inv2 AS (
    SELECT *, pow(sqrt(px * px + py * py) / 11616778.382258004, 1.1033462495439246) AS t, atan2(px, py) AS theta FROM inv
), inv3 AS (
    SELECT *, pi() / 2 - 2 * atan(t) AS chi, -19.0 + degrees(theta / 0.9063338008475187) AS lon0 FROM inv2
), lonlat AS (
    SELECT *, lon0 - ceil((lon0 - 180.0) / 360.0) * 360.0 AS lon,
           degrees(chi + 0.0033565514853511427 * sin(2 * chi) + 6.5718727752939625e-06 * sin(4 * chi)
                   + 1.764564364678164e-08 * sin(6 * chi) + 5.3284785490533986e-11 * sin(8 * chi)) AS lat
    FROM inv3
)
SELECT grid_id, iy, ix, x, y, lon, lat FROM lonlat
