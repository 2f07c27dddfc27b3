WITH m AS (
    SELECT run_id, trim(opt_key) AS opt_key, arg_max(opt_value, CAST(layer AS BIGINT) * 1000000000 + pos) AS opt_value, min(pos) AS first_pos
    FROM option_layers GROUP BY run_id, trim(opt_key)
)
SELECT run_id, string_agg('-' || opt_key || ' ' || opt_value, ' ' ORDER BY first_pos, opt_key) AS args,
       CAST(count(*) AS INTEGER) AS n_options
FROM m GROUP BY run_id
