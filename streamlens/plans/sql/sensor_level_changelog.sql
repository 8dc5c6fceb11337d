WITH r AS (SELECT DISTINCT seq, id, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS level
           FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
m AS (SELECT *, lag(level) OVER (PARTITION BY id ORDER BY seq) AS old_level FROM r),
d AS (SELECT seq, level, 1 AS step FROM m WHERE old_level IS DISTINCT FROM level
      UNION ALL SELECT seq, old_level, -1 FROM m WHERE old_level <> level),
n AS (SELECT seq, level, step, (sum(step) OVER (PARTITION BY level ORDER BY seq))::BIGINT AS now FROM d)
SELECT seq, level, true AS is_add, now AS sensors FROM n WHERE now > 0
UNION ALL
SELECT seq, level, false, now - step FROM n WHERE now - step > 0
