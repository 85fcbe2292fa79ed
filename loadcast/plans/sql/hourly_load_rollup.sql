-- Each host's latest values summarised per wall-clock hour.
SELECT ip, date_trunc('hour', time_stamp) AS hour, count(*) AS n, min(metric) AS min_load, max(metric) AS max_load,
       avg(metric) AS avg_load
FROM {{latest_value_per_point}} GROUP BY ALL
