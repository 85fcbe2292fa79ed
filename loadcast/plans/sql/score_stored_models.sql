-- Every usable current offline model scored over its history times and the next hour.
WITH f AS (SELECT ip, ds, step, trend_s * mult AS trend,
                  trend_s * mult + yearly_s * mult + weekly_s * mult + daily_s * mult AS yhat, width
           FROM {{_forecast_terms}} WHERE step <= 120 AND usable)
SELECT ip, ds, step = 0 AS is_history, trend, yhat, yhat - width AS yhat_lower, yhat + width AS yhat_upper FROM f
