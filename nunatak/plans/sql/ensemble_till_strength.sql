WITH d AS (
    SELECT param, CAST(default_value AS DOUBLE) AS v FROM param_specs WHERE set_name = 'till-calib' AND kind = 'default'
      AND TRY_CAST(default_value AS DOUBLE) IS NOT NULL
), n AS (
    SELECT DISTINCT
           CASE WHEN regexp_matches(trim(id), '^([+-]?[0-9]+)(\.0*)?$')
                THEN CAST(CAST(regexp_extract(trim(id), '^([+-]?[0-9]+)(\.0*)?$', 1) AS DECIMAL(38, 0)) AS VARCHAR)
                ELSE trim(id) END AS run_id,
           lower(trim(climate)) AS climate, climate_file,
           coalesce(a_glen, (SELECT v FROM d WHERE param = 'a_glen')) AS a_glen,
           coalesce(sia_n, (SELECT v FROM d WHERE param = 'sia_n')) AS sia_n,
           coalesce(pseudo_plastic_q, (SELECT v FROM d WHERE param = 'pseudo_plastic_q')) AS pseudo_plastic_q,
           coalesce(z_min, (SELECT v FROM d WHERE param = 'z_min')) AS z_min,
           coalesce(z_max, (SELECT v FROM d WHERE param = 'z_max')) AS z_max,
           coalesce(phi_min, (SELECT v FROM d WHERE param = 'phi_min')) AS phi_min,
           coalesce(phi_max, (SELECT v FROM d WHERE param = 'phi_max')) AS phi_max,
           coalesce(till_effective_fraction_overburden, (SELECT v FROM d WHERE param = 'till_effective_fraction_overburden')) AS till_effective_fraction_overburden,
           coalesce(pseudo_plastic_uthreshold, (SELECT v FROM d WHERE param = 'pseudo_plastic_uthreshold')) AS pseudo_plastic_uthreshold
    FROM ensemble_runs
), c AS (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS k FROM n
), clean AS (
SELECT run_id, climate, climate_file, a_glen, sia_n, pseudo_plastic_q, z_min, z_max, phi_min, phi_max,
       till_effective_fraction_overburden, pseudo_plastic_uthreshold
FROM c WHERE k = 1 AND climate IN ('given_flux', 'degree_day', 'elevation_lapse')
), bands AS (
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
    FROM bands GROUP BY iy, ix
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
), ice AS (
    SELECT topg AS b FROM thick WHERE survey_year = 2010 AND thk > 0
)
SELECT run_id, (SELECT count(*) FROM ice) AS n_cells,
       CASE WHEN z_min < z_max THEN avg(CASE WHEN b <= z_min THEN phi_min WHEN b >= z_max THEN phi_max
                                             ELSE phi_min + (phi_max - phi_min) * (b - z_min) / (z_max - z_min) END) END AS mean_phi,
       CASE WHEN z_min < z_max THEN avg(CASE WHEN b <= z_min THEN 1.0 WHEN b IS NOT NULL THEN 0.0 END) END AS share_low,
       CASE WHEN z_min < z_max THEN avg(CASE WHEN b >= z_max THEN 1.0 WHEN b IS NOT NULL THEN 0.0 END) END AS share_high
FROM clean LEFT JOIN ice ON true GROUP BY run_id, z_min, z_max, phi_min, phi_max
