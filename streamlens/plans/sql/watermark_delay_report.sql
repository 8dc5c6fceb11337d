WITH once AS (SELECT seq, any_value(id) AS id, any_value("timestamp") AS t FROM readings WHERE "timestamp" IS NOT NULL GROUP BY seq),
placed AS (SELECT id, t - t % 15 AS ws, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM once),
flagged AS (SELECT d, id, ws, coalesce(ws + 15 <= seen - d, false) AS late
            FROM placed, unnest([0, 1, 5, 15, 60, 300, 900, 3600]) AS delays(d)),
per_window AS (SELECT d, id, ws, count(*) AS n, count(*) FILTER (late) AS late FROM flagged GROUP BY d, id, ws)
SELECT d::BIGINT AS delay_seconds, sum(late)::BIGINT AS late_readings, sum(late) / sum(n) AS late_share,
       count(*) FILTER (late > 0) AS incomplete_windows, count(*) FILTER (late = n) AS lost_windows
FROM per_window GROUP BY d
