-- Points with a host and a time whose message is not late, with its window start.
SELECT p.*, m.window_start
FROM {{flatten_points}} p JOIN {{_message_marks}} m USING (kafka_offset)
WHERE p.ip IS NOT NULL AND p.time_stamp IS NOT NULL
  AND NOT COALESCE(m.window_start + INTERVAL 3 SECOND <= m.watermark, false)
