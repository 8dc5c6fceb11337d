WITH once AS (SELECT seq, any_value(id) AS id, any_value("timestamp") AS t, any_value(temperature) AS temperature
              FROM readings WHERE "timestamp" IS NOT NULL GROUP BY seq),
placed AS (SELECT *, t - t % 3600 AS ws, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM once)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end, count(*) AS cnt,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temp
FROM placed
WHERE NOT coalesce(ws + 3600 <= seen - 1, false) AND temperature IS NOT NULL AND NOT isnan(temperature)
GROUP BY id, ws
