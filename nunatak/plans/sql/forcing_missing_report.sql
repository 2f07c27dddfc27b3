SELECT run_id,
       CAST(year(DATE '1970-01-01' + CAST(floor(epoch_us("time") / 86400000000) AS INTEGER)) AS INTEGER) AS year,
       count(*) AS n_rows,
       count(*) FILTER (WHERE tas IS NULL) AS tas_null,
       count(*) FILTER (WHERE tas >= 1e19 AND NOT isnan(tas)) AS tas_fill,
       count(*) FILTER (WHERE isnan(tas)) AS tas_nan,
       count(*) FILTER (WHERE gld IS NULL) AS gld_null,
       count(*) FILTER (WHERE isnan(gld)) AS gld_nan
FROM daily_fields GROUP BY ALL
