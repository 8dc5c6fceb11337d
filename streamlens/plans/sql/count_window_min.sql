WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
, w AS (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
    min(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS min_temperature
  FROM r)
SELECT seq, id, n, min_temperature FROM w WHERE n % 2 = 0
