-- Host-time pairs reported with two or more distinct values, with the first and final value.
WITH p AS (
    SELECT * FROM {{flatten_points}} WHERE ip IS NOT NULL AND time_stamp IS NOT NULL AND metric IS NOT NULL
), ranked AS (
    SELECT ip, time_stamp, metric,
           row_number() OVER (PARTITION BY ip, time_stamp ORDER BY record_time, kafka_offset, fragment_pos, point_pos) AS r_first,
           row_number() OVER (PARTITION BY ip, time_stamp
                              ORDER BY record_time DESC, kafka_offset DESC, fragment_pos DESC, point_pos DESC) AS r_last
    FROM p
)
SELECT ip, time_stamp, count(*) AS n_values, count(DISTINCT metric) AS n_distinct,
       max(CASE WHEN r_first = 1 THEN metric END) AS first_metric,
       max(CASE WHEN r_last = 1 THEN metric END) AS last_metric
FROM ranked GROUP BY ip, time_stamp HAVING count(DISTINCT metric) >= 2
