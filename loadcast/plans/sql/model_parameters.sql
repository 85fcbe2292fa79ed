-- The current models' parameters in long form.
WITH cm AS (SELECT * FROM {{current_models}})
SELECT ip, stage, 'k' AS param, 0 AS idx, k AS value FROM cm
UNION ALL SELECT ip, stage, 'm', 0, m FROM cm
UNION ALL SELECT ip, stage, 'sigma_obs', 0, sigma_obs FROM cm
UNION ALL SELECT ip, stage, 'delta', CAST(i - 1 AS INTEGER), delta[i] FROM cm, range(1, CAST(len(delta) AS BIGINT) + 1) t(i)
UNION ALL SELECT ip, stage, 'beta', CAST(i - 1 AS INTEGER), beta[i] FROM cm, range(1, CAST(len(beta) AS BIGINT) + 1) t(i)
