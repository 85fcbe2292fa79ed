-- Stamps: digit text as epoch seconds, shown as UTC+8 wall-clock time, checked against data_info.
WITH s AS (
    SELECT kafka_offset, data_info,
           CASE WHEN regexp_full_match(time_stamp, '[0-9]+') THEN TRY_CAST(time_stamp AS BIGINT) END AS epoch
    FROM {{flat_json_scan}} WHERE topic = 'stamps'
), l AS (
    SELECT *, CASE WHEN epoch <= 253402214399
                   THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(epoch + 28800) END AS local_time FROM s
)
SELECT kafka_offset, epoch, local_time, local_time = data_info AS matches FROM l
