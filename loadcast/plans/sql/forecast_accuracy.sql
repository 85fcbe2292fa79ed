-- Per host: error, bias and interval coverage of stored forecasts against arrived loads.
WITH m AS (SELECT *, yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL AS bounded FROM {{_forecast_matches}})
SELECT ip, count(*) AS n_matched, avg(abs(metric - yhat)) AS mae, avg(metric - yhat) AS bias,
       count(*) FILTER (WHERE bounded) AS n_bounded,
       CASE WHEN count(*) FILTER (WHERE bounded) > 0
            THEN (count(*) FILTER (WHERE bounded AND yhat_lower <= metric AND metric <= yhat_upper))::DOUBLE
                 / count(*) FILTER (WHERE bounded) END AS coverage
FROM m GROUP BY ip
