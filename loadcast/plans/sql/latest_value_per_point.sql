-- Per host and time, the value of the last arrival and counts of values.
WITH p AS (
    SELECT * FROM {{flatten_points}} WHERE ip IS NOT NULL AND time_stamp IS NOT NULL AND metric IS NOT NULL
), last AS (
    SELECT ip, time_stamp, metric, record_time FROM p
    QUALIFY row_number() OVER (PARTITION BY ip, time_stamp
                               ORDER BY record_time DESC, kafka_offset DESC, fragment_pos DESC, point_pos DESC) = 1
), counts AS (
    SELECT ip, time_stamp, count(*) AS n_values, count(DISTINCT metric) AS n_distinct FROM p GROUP BY ip, time_stamp
)
SELECT ip, time_stamp, metric, record_time, n_values, n_distinct FROM last JOIN counts USING (ip, time_stamp)
