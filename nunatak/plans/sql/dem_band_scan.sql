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
)
SELECT iy, ix, 402050.0 + 100.0 * ix AS x, 418050.0 + 100.0 * iy AS y, topg, usurf_1986, usurf_1997, usurf_2004, usurf_2010 FROM wide
