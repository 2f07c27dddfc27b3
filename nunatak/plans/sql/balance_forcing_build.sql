WITH s AS (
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
), targets AS (
    SELECT DISTINCT iy AS dst_iy, ix AS dst_ix,
           ((402050.0 + 100.0 * ix) - 402250.0) / 500.0 AS fx, ((418050.0 + 100.0 * iy) - 418250.0) / 500.0 AS fy
    FROM dem_cells
), t2 AS (
    SELECT dst_iy, dst_ix, CAST(floor(fx) AS INTEGER) AS i, CAST(floor(fy) AS INTEGER) AS j,
           fx - floor(fx) AS a, fy - floor(fy) AS bb FROM targets
), corners AS (
    SELECT dst_iy, dst_ix, j AS src_iy, i AS src_ix, (1 - a) * (1 - bb) AS w FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j, i + 1, a * (1 - bb) FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j + 1, i, (1 - a) * bb FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j + 1, i + 1, a * bb FROM t2
), kept AS (SELECT * FROM corners WHERE w > 0), bad AS (
    SELECT DISTINCT dst_iy, dst_ix FROM kept WHERE src_ix < 0 OR src_ix > 499 OR src_iy < 0 OR src_iy > 399
), weights AS (
    SELECT k.* FROM kept k ANTI JOIN bad USING (dst_iy, dst_ix)
), years AS (SELECT DISTINCT year FROM annual), tgt AS (SELECT DISTINCT dst_iy, dst_ix FROM weights), sums AS (
    SELECT a.year, w.dst_iy, w.dst_ix,
           sum(w.w * a.climatic_mass_balance) FILTER (WHERE a.climatic_mass_balance IS NOT NULL) AS sw,
           sum(w.w) FILTER (WHERE a.climatic_mass_balance IS NOT NULL) AS ww
    FROM weights w JOIN annual a ON a.iy = w.src_iy AND a.ix = w.src_ix GROUP BY ALL
), remap AS (
    SELECT y.year, t.dst_iy AS iy, t.dst_ix AS ix, s.sw / s.ww AS climatic_mass_balance
    FROM years y CROSS JOIN tgt t LEFT JOIN sums s ON s.year = y.year AND s.dst_iy = t.dst_iy AND s.dst_ix = t.dst_ix
), forcing AS (
    SELECT year, iy, ix, make_date(year, 1, 1) AS "time", make_date(year, 1, 1) AS time_lo, make_date(year + 1, 1, 1) AS time_hi,
           coalesce(climatic_mass_balance, 0.0) AS climatic_mass_balance
    FROM remap
)
SELECT * FROM forcing
