WITH r AS (SELECT DISTINCT * FROM readings WHERE timestamp IS NOT NULL),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
        timestamp - (timestamp % 15 + 15) % 15 + 15 AS we FROM r)
SELECT id, make_timestamp((we - 15) * 1000000) AS window_start, make_timestamp(we * 1000000) AS window_end,
  max(temperature) AS max_temperature, arg_max(timestamp, seq) AS last_timestamp
FROM w WHERE (wm IS NULL OR we > wm) AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, we
