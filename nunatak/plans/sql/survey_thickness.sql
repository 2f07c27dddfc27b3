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
)
SELECT * FROM thick
