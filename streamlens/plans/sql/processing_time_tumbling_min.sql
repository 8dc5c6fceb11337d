WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
, w AS (SELECT *, epoch_us(arrived_at) - epoch_us(arrived_at) % 15000000 AS ws FROM r)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end, min(temperature) AS min_temperature
FROM w GROUP BY id, ws
