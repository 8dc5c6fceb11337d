WITH r AS (SELECT DISTINCT seq, id, temperature FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
latest AS (SELECT id, arg_max(temperature, seq) AS latest_temp FROM r GROUP BY id),
matched AS (SELECT r.id, max(r.seq) AS last FROM r JOIN sensor_temp s ON s.id = r.id AND s.temp = r.temperature GROUP BY r.id),
late AS (SELECT m.id, count(r.seq) AS behind FROM matched m LEFT JOIN r ON r.id = m.id AND r.seq > m.last GROUP BY m.id)
SELECT coalesce(s.id, l.id) AS id, s.temp AS stored_temp, latest_temp, behind,
       CASE WHEN s.id IS NULL THEN 'missing' WHEN l.id IS NULL THEN 'unseen' WHEN behind = 0 THEN 'current' ELSE 'outdated' END AS status
FROM sensor_temp s FULL JOIN latest l ON l.id = s.id LEFT JOIN late b ON b.id = coalesce(s.id, l.id)
