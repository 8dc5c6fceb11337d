WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL)
, w AS (SELECT *, timestamp - (timestamp % 10 + 10) % 10 AS ws FROM r)
SELECT id, make_timestamp((ws + 10) * 1000000) AS window_end, count(*) AS cnt, avg(temperature) AS avg_temp
FROM w GROUP BY id, ws
