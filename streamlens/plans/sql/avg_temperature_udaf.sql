WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
SELECT id, sum(temperature) / count(*) AS avg_temp FROM r GROUP BY id
