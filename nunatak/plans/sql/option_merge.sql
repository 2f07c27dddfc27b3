SELECT run_id, trim(opt_key) AS opt_key, arg_max(opt_value, CAST(layer AS BIGINT) * 1000000000 + pos) AS opt_value,
       min(pos) AS first_pos, max(layer) AS from_layer
FROM option_layers GROUP BY run_id, trim(opt_key)
