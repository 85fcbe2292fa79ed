-- The points of every message, as the laterally joined table function returns them.
SELECT kafka_offset, record_time, ip, time_stamp, metric FROM {{flatten_points}}
