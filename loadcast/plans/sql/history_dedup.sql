-- One value per host and time: the newest push (smallest list index).
WITH h AS (SELECT * FROM {{history_import}} WHERE ds IS NOT NULL)
SELECT ip, ds, arg_min(y, list_index) AS y, count(*) AS n_entries FROM h GROUP BY ip, ds
