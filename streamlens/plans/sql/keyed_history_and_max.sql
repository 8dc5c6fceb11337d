WITH r AS (SELECT DISTINCT * FROM readings)
SELECT id, list(temperature ORDER BY seq) AS temperatures, arg_max(timestamp, seq) AS last_timestamp,
  max(CASE WHEN NOT isnan(temperature) THEN temperature END) AS max_temperature
FROM r GROUP BY id
