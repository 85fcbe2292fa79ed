-- The offline model of every host in force at 2024-03-04 00:00:00 UTC.
SELECT ip, store_key, saved_at, k, m, sigma_obs, y_scale, delta, beta
FROM model_snapshots
WHERE stage = 'offline' AND ip IS NOT NULL AND saved_at <= TIMESTAMPTZ '2024-03-04 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY saved_at DESC, store_key DESC) = 1
