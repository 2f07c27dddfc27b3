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
           402000.0 + 1000.0 * (i % 250) AS xl, 418000.0 + 1000.0 * (i // 250) AS yl
    FROM (SELECT unnest(range(50000)) AS i)
), ox AS (
    SELECT dst_iy, dst_ix, CAST(floor((xl - 125000.0) / 2500.0) AS INTEGER) + k AS si, xl, yl FROM t, (VALUES (0), (1), (2)) a(k)
), oxy AS (
    SELECT dst_iy, dst_ix, si, CAST(floor((yl - 200000.0) / 2500.0) AS INTEGER) + k AS sj, xl, yl FROM ox, (VALUES (0), (1), (2)) b(k)
), ov AS (
    SELECT dst_iy, dst_ix, sj AS src_iy, si AS src_ix,
           greatest(xl, 125000.0 + 2500.0 * si) AS x0, least(xl + 1000.0, 127500.0 + 2500.0 * si) AS x1,
           greatest(yl, 200000.0 + 2500.0 * sj) AS y0, least(yl + 1000.0, 202500.0 + 2500.0 * sj) AS y1
    FROM oxy
), w AS (
    SELECT dst_iy, dst_ix, src_iy, src_ix, (x1 - x0) * (y1 - y0) AS w,
           (x0 + x1) / 2 - (126250.0 + 2500.0 * src_ix) AS ox, (y0 + y1) / 2 - (201250.0 + 2500.0 * src_iy) AS oy
    FROM ov WHERE x1 > x0 AND y1 > y0
)
SELECT m.run_id, m.month, w.dst_iy AS iy, w.dst_ix AS ix,
       sum(w.w * m.climatic_mass_balance) / sum(w.w) AS climatic_mass_balance,
       sum(w.w * m.ice_surface_temp) / sum(w.w) AS ice_surface_temp,
       sum(w.w) / 1e6 AS covered_fraction
FROM monthly m JOIN w ON m.iy = w.src_iy AND m.ix = w.src_ix
GROUP BY ALL
