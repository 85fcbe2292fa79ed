-- Decoded numbers messages with a value.
SELECT kafka_offset, record_time, data FROM {{flat_json_scan}} WHERE topic = 'numbers' AND data IS NOT NULL
