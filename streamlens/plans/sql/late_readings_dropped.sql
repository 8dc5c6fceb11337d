WITH r AS (SELECT DISTINCT * FROM readings WHERE timestamp IS NOT NULL),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
        timestamp - (timestamp % 15 + 15) % 15 + 15 AS we FROM r)
SELECT seq, id, timestamp, make_timestamp(we * 1000000) AS window_end, make_timestamp(wm * 1000000) AS watermark
FROM w WHERE we <= wm
