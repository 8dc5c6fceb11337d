WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN temperature END AS temperature, CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN 'high temp warning' ELSE 'temp normal' END AS status FROM r
