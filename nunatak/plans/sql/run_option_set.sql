WITH n AS (
    SELECT DISTINCT
           CASE WHEN regexp_matches(trim(id), '^([+-]?[0-9]+)(\.0*)?$')
                THEN CAST(CAST(regexp_extract(trim(id), '^([+-]?[0-9]+)(\.0*)?$', 1) AS DECIMAL(38, 0)) AS VARCHAR)
                ELSE trim(id) END AS run_id,
           lower(trim(climate)) AS climate, climate_file, a_glen, sia_n, pseudo_plastic_q, pseudo_plastic_uthreshold, till_effective_fraction_overburden, phi_min, phi_max, z_min, z_max
    FROM ensemble_runs
), clean AS (
    SELECT * FROM n WHERE climate IN ('given_flux', 'degree_day', 'elevation_lapse')
      AND run_id IN (SELECT run_id FROM n GROUP BY run_id HAVING count(*) = 1)
), kinds(layer, kind, standard) AS (
    VALUES (0, 'general', 'standard'), (1, 'grid', '500'), (2, 'stress_balance', 'hybrid'), (3, 'climate', NULL),
           (4, 'hydrology', 'diffuse'), (5, 'calving', 'afloat'), (6, 'scalar', 'monthly'), (7, 'spatial', 'basic')
), named AS (
    SELECT CASE WHEN regexp_matches(trim(run_id), '^([+-]?[0-9]+)(\.0*)?$')
                THEN CAST(CAST(regexp_extract(trim(run_id), '^([+-]?[0-9]+)(\.0*)?$', 1) AS DECIMAL(38, 0)) AS VARCHAR)
                ELSE trim(run_id) END AS run_id,
           lower(trim(kind)) AS kind, max(lower(trim(choice))) AS choice
    FROM run_choices GROUP BY ALL
), chosen AS (
    SELECT run_id, layer, kind, coalesce(named.choice, standard, climate) AS choice
    FROM clean CROSS JOIN kinds LEFT JOIN named USING (run_id, kind)
), runs AS (
    SELECT clean.*, g.choice AS grid, 'icecap_g' || g.choice || 'm_id_' || run_id || '_1980_2016.nc' AS file
    FROM clean JOIN chosen g USING (run_id)
    WHERE g.kind = 'grid' AND run_id NOT IN (SELECT run_id FROM chosen WHERE (kind, choice) NOT IN (SELECT (kind, choice) FROM option_presets))
), size AS (
    SELECT max(TRY_CAST(regexp_extract(line, 'xsize\s*=\s*([0-9]+)', 1) AS INT)) FILTER (WHERE line LIKE '%xsize%') AS nx,
           max(TRY_CAST(regexp_extract(line, 'ysize\s*=\s*([0-9]+)', 1) AS INT)) FILTER (WHERE line LIKE '%ysize%') AS ny
    FROM grid_lines WHERE grid_id = 'src_500'
), defaults AS (
    SELECT param, TRY_CAST(default_value AS DOUBLE) AS v FROM param_specs WHERE set_name = 'till-calib' AND kind = 'default'
), long AS (
    UNPIVOT (SELECT run_id, coalesce(a_glen, (SELECT v FROM defaults WHERE param = 'a_glen')) AS a_glen, coalesce(sia_n, (SELECT v FROM defaults WHERE param = 'sia_n')) AS sia_n, coalesce(pseudo_plastic_q, (SELECT v FROM defaults WHERE param = 'pseudo_plastic_q')) AS pseudo_plastic_q, coalesce(pseudo_plastic_uthreshold, (SELECT v FROM defaults WHERE param = 'pseudo_plastic_uthreshold')) AS pseudo_plastic_uthreshold, coalesce(till_effective_fraction_overburden, (SELECT v FROM defaults WHERE param = 'till_effective_fraction_overburden')) AS till_effective_fraction_overburden, coalesce(phi_min, (SELECT v FROM defaults WHERE param = 'phi_min')) AS phi_min, coalesce(phi_max, (SELECT v FROM defaults WHERE param = 'phi_max')) AS phi_max, coalesce(z_min, (SELECT v FROM defaults WHERE param = 'z_min')) AS z_min, coalesce(z_max, (SELECT v FROM defaults WHERE param = 'z_max')) AS z_max FROM runs)
    ON a_glen, sia_n, pseudo_plastic_q, pseudo_plastic_uthreshold, till_effective_fraction_overburden, phi_min, phi_max, z_min, z_max INTO NAME param VALUE v
), keys(param, opt_key) AS (
    VALUES ('a_glen', 'flow.softness.constant'), ('sia_n', 'flow.sia.exponent'), ('sia_n', 'flow.ssa.exponent'), ('pseudo_plastic_q', 'basal.q.value'),
           ('pseudo_plastic_uthreshold', 'basal.q.threshold'), ('till_effective_fraction_overburden', 'basal.till.fraction'),
           ('phi_min', 'basal.till.phi_min'), ('phi_max', 'basal.till.phi_max'), ('z_min', 'basal.till.bed_min'), ('z_max', 'basal.till.bed_max')
), options(run_id, layer, part, pos, opt_key, opt_value, param_value) AS (
    SELECT run_id, layer, CASE WHEN layer = 2 THEN 9 ELSE 0 END, pos, trim(opt_key),
           CASE WHEN kind = 'calving' AND trim(opt_key) = 'front.methods' AND (run_id, 'frontal_melt', 'yes') IN (SELECT (run_id, kind, choice) FROM named)
                THEN opt_value || ',frontal_melt' ELSE opt_value END, NULL::DOUBLE
    FROM chosen JOIN option_presets USING (kind, choice)
    UNION ALL SELECT run_id, 0, 1, 0, 'output.file', file, NULL FROM runs
    UNION ALL SELECT run_id, 1, 1, 0, 'grid.Mx', CAST(CAST(trunc(nx * 500 / CAST(grid AS INT)) AS INT) AS VARCHAR), NULL FROM runs, size
    UNION ALL SELECT run_id, 1, 1, 0, 'grid.My', CAST(CAST(trunc(ny * 500 / CAST(grid AS INT)) AS INT) AS VARCHAR), NULL FROM runs, size
    UNION ALL SELECT run_id, 2, 1, 0, opt_key, NULL, v FROM long JOIN keys USING (param)
    UNION ALL SELECT run_id, 3, 1, 0, 'surface.file', climate_file, NULL FROM runs
    UNION ALL SELECT run_id, 6, 1, 0, 'output.ts.file', 'ts_' || file, NULL FROM runs
    UNION ALL SELECT CASE WHEN regexp_matches(trim(run_id), '^([+-]?[0-9]+)(\.0*)?$')
                THEN CAST(CAST(regexp_extract(trim(run_id), '^([+-]?[0-9]+)(\.0*)?$', 1) AS DECIMAL(38, 0)) AS VARCHAR)
                ELSE trim(run_id) END, layer, CASE WHEN layer = 2 THEN 0 ELSE 2 END, pos, trim(opt_key), opt_value, NULL FROM option_layers
)
SELECT run_id, opt_key, opt_value, param_value, layer, opt_key IN (SELECT trim(opt_key) FROM option_keys) AS known
FROM options WHERE run_id IN (SELECT run_id FROM runs)
QUALIFY row_number() OVER (PARTITION BY run_id, opt_key ORDER BY layer DESC, part DESC, pos DESC, opt_value DESC) = 1
