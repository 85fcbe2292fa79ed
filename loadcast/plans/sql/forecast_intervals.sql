-- 80% bounds around the usable next-hour forecasts, widening past the training span.
WITH f AS (SELECT ip, ds, trend_s * mult + yearly_s * mult + weekly_s * mult + daily_s * mult AS yhat, width
           FROM {{_forecast_terms}} WHERE step BETWEEN 1 AND 120 AND usable)
SELECT ip, ds, yhat, yhat - width AS yhat_lower, yhat + width AS yhat_upper FROM f
