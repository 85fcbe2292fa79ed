-- The next 120 forecast times of every current offline model.
SELECT ip, ds, step FROM {{_offline_horizon}} WHERE step BETWEEN 1 AND 120
