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
), c AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS k FROM n)
SELECT run_id, climate, climate_file, a_glen, sia_n, pseudo_plastic_q, z_min, z_max, phi_min, phi_max,
       till_effective_fraction_overburden, pseudo_plastic_uthreshold,
       CASE WHEN k > 1 THEN 'conflicting run_id' ELSE 'climate not accepted' END AS reason
FROM c WHERE k > 1 OR climate NOT IN ('given_flux', 'degree_day', 'elevation_lapse')
