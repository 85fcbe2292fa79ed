-- Total and count of the numbers.
SELECT CAST(COALESCE(sum(data), 0) AS BIGINT) AS total, count(*) AS n FROM {{_numbers}}
