-- Legacy history lines typed: time from the first 23 characters, load from the 25th on.
WITH parsed AS (
    SELECT ip, list_index, try_strptime(substr(line, 1, 23), '%Y-%m-%d %H:%M:%S.%g') AS ds, substr(line, 25) AS y_text
    FROM history_lines
)
SELECT ip, list_index, CAST(ds AS TIMESTAMP) AS ds,
       CASE WHEN ds IS NOT NULL
             AND regexp_full_match(y_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(y_text AS DOUBLE)) THEN TRY_CAST(y_text AS DOUBLE) END AS y
FROM parsed
