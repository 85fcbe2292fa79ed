-- The legacy forecast store typed: forecast time, the forecast numbers and a check of the stored ds.
WITH r AS (
    SELECT ip, CAST(try_strptime(field, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ds, value_json::JSON AS v, written_at
    FROM forecast_store
)
SELECT ip, ds,
       TRY_CAST(json_extract_string(v, '$.yhat') AS DOUBLE) AS yhat,
       TRY_CAST(json_extract_string(v, '$.yhat_lower') AS DOUBLE) AS yhat_lower,
       TRY_CAST(json_extract_string(v, '$.yhat_upper') AS DOUBLE) AS yhat_upper,
       TRY_CAST(json_extract_string(v, '$.trend') AS DOUBLE) AS trend,
       written_at,
       TRY_CAST(json_extract_string(v, '$.ds') AS BIGINT) = epoch_ms(ds) AS ds_ms_ok
FROM r
