-- Stamps arrivals in 60 s windows sliding by 1 s.
WITH m AS (SELECT DISTINCT kafka_offset, record_time FROM flat_topics WHERE topic = 'stamps'),
w AS (SELECT CAST(floor(epoch_us(record_time) / 1000000) AS BIGINT) - k AS s FROM m, range(0, 60) t(k))
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end, count(*) AS n_rows FROM w GROUP BY s
