SELECT run_id, trim(opt_key) AS opt_key, count(*) AS n_rows
FROM option_layers WHERE trim(opt_key) NOT IN (SELECT trim(opt_key) FROM option_keys)
GROUP BY run_id, trim(opt_key)
