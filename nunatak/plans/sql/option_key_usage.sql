WITH u AS (
    SELECT trim(opt_key) AS opt_key, count(DISTINCT run_id) AS n_runs, count(*) AS n_rows FROM option_layers GROUP BY trim(opt_key)
)
SELECT opt_key, n_runs, n_rows, opt_key IN (SELECT trim(opt_key) FROM option_keys) AS known FROM u ORDER BY opt_key
