-- Valid messages per 3 s window of the start time of their first fragment, with a 5 s watermark.
WITH ok AS (
    SELECT DISTINCT kafka_offset, json_extract_string(payload::JSON, '$.dat[0].start') AS start_t
    FROM envelopes
    WHERE json_valid(payload) AND json_type(json_extract(payload::JSON, '$.dat')) = 'ARRAY'
      AND json_array_length(json_extract(payload::JSON, '$.dat')) > 0
), ev AS (
    SELECT kafka_offset, to_timestamp(TRY_CAST(start_t AS BIGINT)) AS event_time
    FROM ok WHERE regexp_full_match(start_t, '-?[0-9]+') AND TRY_CAST(start_t AS BIGINT) IS NOT NULL
), marks AS (
    SELECT kafka_offset, to_timestamp(floor(epoch_us(event_time) / 3000000) * 3) AS window_start,
           max(event_time) OVER (ORDER BY kafka_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS watermark
    FROM ev
)
SELECT window_start, count(*) AS n_messages FROM marks
WHERE NOT COALESCE(window_start + INTERVAL 3 SECOND <= watermark, false)
GROUP BY window_start
