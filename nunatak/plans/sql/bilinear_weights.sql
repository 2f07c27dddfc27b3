WITH targets AS (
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
)
SELECT dst_iy, dst_ix, src_iy, src_ix, w FROM weights
