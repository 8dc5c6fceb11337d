WITH RECURSIVE r AS (SELECT DISTINCT * FROM furnace_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature)),
o AS (SELECT id, seq, arrived_at, temperature AS v, epoch_us(arrived_at) AS c,
        lag(temperature) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS prev FROM r),
n AS (SELECT *, v > coalesce(prev, 4.9e-324) AS rise,
        sum(CASE WHEN v < prev THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS run FROM o),
runs AS (SELECT id, run, arg_min(seq, (c, seq)) AS first_seq, min(arrived_at) AS start_at, max(arrived_at) AS end_at, count(*) AS readings,
           arg_min(v, (c, seq)) AS start_temperature, arg_max(v, (c, seq)) AS end_temperature, min(c) AS start_c FROM n GROUP BY id, run HAVING bool_or(rise)),
starts AS (SELECT id, run, min(c) AS c FROM n GROUP BY id, run),
rises AS (SELECT id, run, c FROM n WHERE rise),
chain(id, run, c) AS (
  SELECT id, run, min(c) FROM rises GROUP BY id, run
  UNION ALL
  SELECT id, run, c FROM (
    SELECT ch.id, ch.run, (SELECT min(r.c) FROM rises r WHERE r.id = ch.id AND r.run = ch.run AND r.c > ch.c + 10000000) AS c FROM chain ch)
  WHERE c IS NOT NULL),
warned AS (SELECT ch.id, ch.run, count(*) AS warnings FROM chain ch LEFT JOIN starts s ON s.id = ch.id AND s.run = ch.run + 1
           WHERE s.c IS NULL OR s.c > ch.c + 10000000 GROUP BY ch.id, ch.run)
SELECT first_seq, runs.id, start_at, end_at, readings, start_temperature, end_temperature, coalesce(warnings, 0) AS warnings
FROM runs LEFT JOIN warned ON warned.id = runs.id AND warned.run = runs.run
