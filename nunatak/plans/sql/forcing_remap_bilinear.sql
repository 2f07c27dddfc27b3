WITH raw AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER) AS day
    FROM daily_fields
    WHERE iy BETWEEN 0 AND 239 AND ix BETWEEN 0 AND 299
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, day, iy, ix
        ORDER BY ingest_ts DESC, src_file DESC, tas DESC NULLS LAST, gld DESC NULLS LAST) AS rn
    FROM raw
), clean AS (
    SELECT run_id, day, CAST(year(day) AS INTEGER) AS year, iy, ix,
           CASE WHEN tas IS NULL OR isnan(tas) OR tas >= 1e19 THEN 273.15 ELSE tas END AS ice_surface_temp,
           CASE WHEN gld IS NULL OR isnan(gld) THEN 0.0 ELSE gld END AS climatic_mass_balance
    FROM ranked WHERE rn = 1
), monthly AS (
    SELECT run_id, CAST(date_trunc('month', day) AS DATE) AS month, iy, ix,
           sum(climatic_mass_balance) AS climatic_mass_balance,
           avg(ice_surface_temp) AS ice_surface_temp,
           count(*) AS n_days
    FROM clean GROUP BY ALL
), t AS (
    SELECT CAST(i // 250 AS INTEGER) AS dst_iy, CAST(i % 250 AS INTEGER) AS dst_ix,
           ((402500.0 + 1000.0 * (i % 250)) - 126250.0) / 2500.0 AS fx,
           ((418500.0 + 1000.0 * (i // 250)) - 201250.0) / 2500.0 AS fy
    FROM (SELECT unnest(range(50000)) AS i)
), t2 AS (
    SELECT dst_iy, dst_ix, CAST(floor(fx) AS INTEGER) AS i, CAST(floor(fy) AS INTEGER) AS j,
           fx - floor(fx) AS a, fy - floor(fy) AS bb FROM t
), corners AS (
    SELECT dst_iy, dst_ix, j AS src_iy, i AS src_ix, (1 - a) * (1 - bb) AS w FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j, i + 1, a * (1 - bb) FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j + 1, i, (1 - a) * bb FROM t2
    UNION ALL SELECT dst_iy, dst_ix, j + 1, i + 1, a * bb FROM t2
), w AS (SELECT * FROM corners WHERE w > 0)
SELECT m.run_id, m.month, w.dst_iy AS iy, w.dst_ix AS ix,
       sum(w.w * m.climatic_mass_balance) / sum(w.w) AS climatic_mass_balance,
       sum(w.w * m.ice_surface_temp) / sum(w.w) AS ice_surface_temp
FROM monthly m JOIN w ON m.iy = w.src_iy AND m.ix = w.src_ix
GROUP BY ALL
