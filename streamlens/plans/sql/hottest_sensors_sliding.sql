WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL),
w AS (SELECT id, temperature, timestamp - timestamp % 300 - 300 * back AS ws FROM r, unnest(range(12)) AS steps(back)),
m AS (SELECT ws, id, max(temperature) AS max_temperature FROM w GROUP BY ws, id),
p AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY max_temperature DESC, id) AS place FROM m)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, place::INT AS place, id, max_temperature
FROM p WHERE place <= 10
