-- Per closed cycle and distinct time: the latest arrival's non-null value.
WITH cyc AS (SELECT * FROM {{_host_cycles}} WHERE fired_at IS NOT NULL),
p AS (SELECT * FROM {{_on_time_points}} WHERE metric IS NOT NULL)
SELECT p.ip, c.cycle, p.time_stamp AS ds, p.metric AS y
FROM p JOIN cyc c ON p.ip = c.ip AND p.window_start >= c.anchor AND p.window_start < c.fired_at
QUALIFY row_number() OVER (PARTITION BY p.ip, c.cycle, p.time_stamp
                           ORDER BY p.record_time DESC, p.kafka_offset DESC, p.fragment_pos DESC, p.point_pos DESC) = 1
