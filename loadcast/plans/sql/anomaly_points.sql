-- Arrived loads strictly outside their stored forecast interval.
SELECT ip, ds, metric, yhat, yhat_lower, yhat_upper, CASE WHEN metric < yhat_lower THEN 'low' ELSE 'high' END AS direction
FROM {{_forecast_matches}}
WHERE yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AND (metric < yhat_lower OR metric > yhat_upper)
