WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
, l AS (SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temperature, temperature FROM r)
SELECT seq, id, prev_temperature, temperature FROM l WHERE abs(temperature - prev_temperature) > 10
