WITH f AS (SELECT run_id, trim(opt_key) AS k, min(pos) AS p FROM option_layers GROUP BY run_id, trim(opt_key))
SELECT run_id, list(k ORDER BY p, k) AS keys, CAST(count(*) AS INTEGER) AS n_keys FROM f GROUP BY run_id
