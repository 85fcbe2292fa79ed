-- Count of numbers per non-negative remainder modulo 4.
SELECT CAST(((data % 4) + 4) % 4 AS BIGINT) AS key, count(*) AS n FROM {{_numbers}} GROUP BY 1
