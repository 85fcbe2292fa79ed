-- Stored forecasts with a value, matched to the latest arrived load of the same host and time.
SELECT f.ip, f.ds, f.yhat, f.yhat_lower, f.yhat_upper, a.metric
FROM {{forecast_store_parse}} f JOIN {{latest_value_per_point}} a ON f.ip = a.ip AND f.ds = a.time_stamp
WHERE f.yhat IS NOT NULL
