WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, timestamp, temperature, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high' ELSE 'low' END AS tag FROM r
