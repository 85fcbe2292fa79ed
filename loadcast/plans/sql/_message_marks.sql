-- Per distinct message: its 3 s window and the watermark it sees (greatest earlier broker time minus 3 s).
SELECT kafka_offset, record_time,
       to_timestamp(floor(epoch_us(record_time) / 3000000) * 3) AS window_start,
       max(record_time) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 3 SECOND AS watermark
FROM (SELECT DISTINCT kafka_offset, record_time FROM envelopes)
