WITH prior AS (
    SELECT param, loc AS prior_lo, loc + scale AS prior_hi
    FROM param_specs
    WHERE set_name = 'flow-calib' AND kind = 'uniform'
),
samples AS (
    SELECT 'a_glen' AS param, a_glen AS value FROM posterior_samples
    UNION ALL SELECT 'sia_n', sia_n FROM posterior_samples
    UNION ALL SELECT 'pseudo_plastic_q', pseudo_plastic_q FROM posterior_samples
    UNION ALL SELECT 'z_min', z_min FROM posterior_samples
    UNION ALL SELECT 'z_max', z_max FROM posterior_samples
)
SELECT 'flow-calib' AS set_name, p.param, p.prior_lo, p.prior_hi,
       COUNT(s.value) AS n_samples, MIN(s.value) AS post_min, MAX(s.value) AS post_max,
       AVG(s.value) AS post_mean,
       COUNT(*) FILTER (WHERE s.value BETWEEN p.prior_lo AND p.prior_hi) AS n_inside
FROM prior p JOIN samples s ON s.param = p.param
GROUP BY p.param, p.prior_lo, p.prior_hi
