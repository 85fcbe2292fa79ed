-- Distinct flat-topic messages with their payload parsed when it is valid JSON.
SELECT kafka_offset, topic, record_time, json_valid(payload) AS parsed,
       CASE WHEN json_valid(payload) THEN payload::JSON END AS j
FROM (SELECT DISTINCT kafka_offset, topic, record_time, payload FROM flat_topics)
