WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL)
SELECT id, count(*) AS n, regr_slope(temperature, timestamp / 3600.0) AS slope_per_hour, avg(temperature) AS mean_temperature
FROM r GROUP BY id HAVING count(DISTINCT timestamp) >= 2
