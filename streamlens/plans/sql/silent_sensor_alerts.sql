WITH r AS (SELECT DISTINCT seq, id, arrived_at FROM readings),
o AS (SELECT *, arrived_at + INTERVAL 60 SECOND AS silent_at, lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at, seq) AS back_at FROM r)
SELECT seq AS last_seq, id, arrived_at AS last_seen, silent_at, back_at FROM o
WHERE silent_at <= (SELECT max(arrived_at) FROM r) AND (back_at IS NULL OR back_at > silent_at)
