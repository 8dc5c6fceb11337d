WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
, w AS (
  SELECT seq, id,
    max({'t': temperature, 'neg_seq': -seq, 'ts': timestamp}) OVER run AS best
  FROM r WINDOW run AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, id, -best.neg_seq AS max_seq, best.ts AS max_timestamp, best.t AS max_temperature FROM w
