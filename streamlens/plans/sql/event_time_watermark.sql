WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, make_timestamp((max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 1000000) AS watermark FROM r
