WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))
, c AS (SELECT *, epoch_us(arrived_at) AS clk FROM r),
l AS (SELECT *, lag(clk) OVER (PARTITION BY id ORDER BY epoch_us(arrived_at), seq) AS prev FROM c),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR clk - prev > 60000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY epoch_us(arrived_at), seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT id, make_timestamp(min(clk)) AS session_start, make_timestamp(max(clk) + 60000000) AS session_end,
  count(*) AS cnt, min(temperature) AS min_temperature
FROM g GROUP BY id, sid
