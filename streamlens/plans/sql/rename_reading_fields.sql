WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, timestamp AS ts, temperature AS temp FROM r
