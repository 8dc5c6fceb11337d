WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL)
, w AS (SELECT *, timestamp - (timestamp % 3600 + 3600) % 3600 AS ws FROM r)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, count(*) AS cnt, min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temp
FROM w GROUP BY id, ws
