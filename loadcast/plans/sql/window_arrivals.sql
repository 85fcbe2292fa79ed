-- Distinct broker times of messages that are not late, with their window and message count.
SELECT record_time, window_start, window_start + INTERVAL 3 SECOND AS window_end, count(*) AS n_messages
FROM {{_message_marks}}
WHERE NOT COALESCE(window_start + INTERVAL 3 SECOND <= watermark, false)
GROUP BY record_time, window_start
