WITH RECURSIVE r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND timestamp IS NOT NULL),
o AS (SELECT id, seq, temperature AS v, timestamp AS c, row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS rn FROM r),
s(id, rn, last, deadline, arm_seq, fired_seq, fired_deadline) AS (
  SELECT DISTINCT id, 0::BIGINT, 4.9e-324::DOUBLE, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT FROM o
  UNION ALL
  SELECT o.id, o.rn, o.v,
    CASE WHEN s.deadline IS NOT NULL AND s.deadline < o.c THEN (CASE WHEN o.v > s.last THEN o.c + 10 END)
         WHEN s.deadline IS NULL AND o.v > s.last THEN o.c + 10
         WHEN s.deadline IS NOT NULL AND o.v < s.last THEN NULL
         ELSE s.deadline END,
    CASE WHEN s.deadline IS NOT NULL AND s.deadline < o.c THEN (CASE WHEN o.v > s.last THEN o.seq END)
         WHEN s.deadline IS NULL AND o.v > s.last THEN o.seq
         WHEN s.deadline IS NOT NULL AND o.v < s.last THEN NULL
         ELSE s.arm_seq END,
    CASE WHEN s.deadline IS NOT NULL AND s.deadline < o.c THEN s.arm_seq END,
    CASE WHEN s.deadline IS NOT NULL AND s.deadline < o.c THEN s.deadline END
  FROM s JOIN o ON o.id = s.id AND o.rn = s.rn + 1
),
fired AS (
  SELECT fired_seq AS arm_seq, id, fired_deadline AS d FROM s WHERE fired_seq IS NOT NULL
  UNION ALL
  SELECT arm_seq, id, deadline AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rn DESC) AS k FROM s) WHERE k = 1 AND deadline IS NOT NULL
)
SELECT arm_seq, id, make_timestamp((d - 10) * 1000000) AS armed_at, make_timestamp((d) * 1000000) AS fired_at FROM fired
