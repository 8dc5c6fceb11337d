WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL)
, w AS (SELECT *, timestamp - (timestamp % 15 + 15) % 15 AS ws FROM r)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 15) * 1000000) AS window_end, max(temperature) AS max_temperature, arg_max(timestamp, seq) AS last_timestamp
FROM w GROUP BY id, ws
