-- The fleet's mean latest load by hour of day.
SELECT CAST(hour(time_stamp) AS INTEGER) AS hour_of_day, count(*) AS n_points, count(DISTINCT ip) AS n_hosts,
       avg(metric) AS avg_load
FROM {{latest_value_per_point}} GROUP BY 1
