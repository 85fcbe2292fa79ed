-- Tokens of the words topic split at single spaces, empty tokens kept, with their lengths.
WITH w AS (SELECT kafka_offset, string_split(a, ' ') AS toks FROM {{flat_json_scan}} WHERE topic = 'words' AND a IS NOT NULL)
SELECT kafka_offset, CAST(i AS INTEGER) AS token_pos, toks[i + 1] AS word, CAST(length(toks[i + 1]) AS INTEGER) AS length
FROM w, range(0, CAST(len(toks) AS BIGINT)) t(i)
