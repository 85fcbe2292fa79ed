-- Every point with a host and a time, once per distinct message.
SELECT ip, time_stamp AS ds, metric AS y, record_time, kafka_offset
FROM {{flatten_points}} WHERE ip IS NOT NULL AND time_stamp IS NOT NULL
