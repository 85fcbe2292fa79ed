-- Messages whose broker time is behind the greatest broker time of all earlier offsets.
WITH m AS (
    SELECT kafka_offset, record_time,
           max(record_time) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
    FROM (SELECT DISTINCT kafka_offset, record_time FROM envelopes)
)
SELECT kafka_offset, record_time, prev_max, (epoch_us(prev_max) - epoch_us(record_time)) / 1e6 AS behind_s,
       (epoch_us(prev_max) - epoch_us(record_time)) / 1e6 > 3 AS late_3s
FROM m WHERE record_time < prev_max
