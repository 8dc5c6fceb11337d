WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL)
, c AS (SELECT *, timestamp AS clk FROM r),
l AS (SELECT *, lag(clk) OVER (PARTITION BY id ORDER BY timestamp, seq) AS prev FROM c),
g AS (SELECT *, sum(CASE WHEN prev IS NULL OR clk - prev > 60 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY timestamp, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM l)
SELECT id, make_timestamp((min(clk)) * 1000000) AS session_start, make_timestamp((max(clk) + 60) * 1000000) AS session_end,
  count(*) AS cnt, min(temperature) AS min_temperature
FROM g GROUP BY id, sid
