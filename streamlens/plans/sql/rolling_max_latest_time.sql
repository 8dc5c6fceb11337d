WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT seq, id, timestamp, max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature FROM r
