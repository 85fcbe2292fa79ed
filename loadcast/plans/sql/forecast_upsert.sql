-- The forecast store after merging the new next-hour forecasts on (ip, ds): new rows replace, others stay.
WITH new AS (SELECT ip, ds, yhat, yhat_lower, yhat_upper, 'new' AS source FROM {{forecast_intervals}}),
old AS (
    SELECT ip, ds, yhat, yhat_lower, yhat_upper, 'existing' AS source FROM {{forecast_store_parse}} p
    WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.ip = p.ip AND n.ds = p.ds)
)
SELECT * FROM new UNION ALL SELECT * FROM old
