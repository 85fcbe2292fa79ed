-- Every host with history and the length of its list.
SELECT ip, count(*) AS n_lines FROM history_lines GROUP BY ip
