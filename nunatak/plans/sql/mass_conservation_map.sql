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
), s AS (
    SELECT sy AS survey_year, iy, ix, topg,
           CASE sy WHEN 1986 THEN usurf_1986 WHEN 1997 THEN usurf_1997 WHEN 2004 THEN usurf_2004 ELSE usurf_2010 END AS usurf
    FROM wide, (VALUES (1986), (1997), (2004), (2010)) t(sy) WHERE has_topg
), t AS (
    SELECT *, CASE WHEN usurf - topg < 0 THEN 0.0 ELSE usurf - topg END AS thk0 FROM s
), thick AS (
    SELECT CAST(survey_year AS INTEGER) AS survey_year, iy, ix, topg,
           CASE WHEN thk0 > 4000 THEN 0.0 ELSE usurf END AS usurf,
           CASE WHEN thk0 > 4000 THEN 0.0 ELSE thk0 END AS thk,
           CASE WHEN topg IS NOT NULL THEN 1 END AS ftt_mask
    FROM t
), seasons AS (
    SELECT CASE WHEN CAST(trim(year_code) AS INTEGER) > 50 THEN 1900 + CAST(trim(year_code) AS INTEGER)
                ELSE 2000 + CAST(trim(year_code) AS INTEGER) END AS year,
           lower(trim(season)) AS season, iy, ix,
           CASE WHEN CAST(b AS DOUBLE) >= 1e20 OR isnan(b) THEN NULL ELSE CAST(b AS DOUBLE) * 910.0 END AS v
    FROM seasonal_balance
), ag AS (
    SELECT CAST(year AS INTEGER) AS year, iy, ix,
           avg(v) FILTER (WHERE season = 'winter') AS w, avg(v) FILTER (WHERE season = 'summer') AS su,
           count(*) FILTER (WHERE season = 'winter') AS nw, count(*) FILTER (WHERE season = 'summer') AS ns
    FROM seasons GROUP BY ALL
), annual AS (
    SELECT year, iy, ix, w + su AS climatic_mass_balance FROM ag WHERE nw > 0 AND ns > 0
), ice AS (
    SELECT CAST(floor(iy / 5) AS INTEGER) AS iy, CAST(floor(ix / 5) AS INTEGER) AS ix, avg(thk) AS thickness
    FROM thick WHERE survey_year = 2010 GROUP BY 1, 2 HAVING avg(thk) IS NOT NULL
), change AS (
    SELECT CAST(floor(iy / 5) AS INTEGER) AS iy, CAST(floor(ix / 5) AS INTEGER) AS ix, avg((usurf_2010 - usurf_2004) / 6) AS observed_change
    FROM wide GROUP BY 1, 2
), speed AS (
    SELECT CAST(floor(iy / 5) AS INTEGER) AS iy, CAST(floor(ix / 5) AS INTEGER) AS ix,
           avg(vx) FILTER (WHERE NOT isnan(vx)) * 31556926 / 28880 AS u, avg(vy) FILTER (WHERE NOT isnan(vy)) * 31556926 / 28880 AS v
    FROM velocity_cells GROUP BY 1, 2
), flux AS (
    SELECT iy, ix, thickness, CASE WHEN thickness = 0 THEN 0 ELSE thickness * u END AS fx, CASE WHEN thickness = 0 THEN 0 ELSE thickness * v END AS fy
    FROM ice LEFT JOIN speed USING (iy, ix)
), balance AS (
    SELECT iy, ix, avg(climatic_mass_balance) / 910 AS surface_balance
    FROM annual WHERE year BETWEEN 2005 AND 2010 GROUP BY iy, ix HAVING count(climatic_mass_balance) = 6
), joined AS (
    SELECT c.iy, c.ix, c.thickness, (e.fx - w.fx + n.fy - s.fy) / 1000 AS divergence, surface_balance, observed_change
    FROM flux c LEFT JOIN flux e ON e.iy = c.iy AND e.ix = c.ix + 1 LEFT JOIN flux w ON w.iy = c.iy AND w.ix = c.ix - 1
    LEFT JOIN flux n ON n.iy = c.iy + 1 AND n.ix = c.ix LEFT JOIN flux s ON s.iy = c.iy - 1 AND s.ix = c.ix
    LEFT JOIN balance b ON b.iy = c.iy AND b.ix = c.ix LEFT JOIN change d ON d.iy = c.iy AND d.ix = c.ix
)
SELECT *, observed_change - surface_balance + divergence AS residual FROM joined
