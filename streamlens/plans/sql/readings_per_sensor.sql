WITH r AS (SELECT DISTINCT * FROM readings)
SELECT id, count(*) AS cnt FROM r GROUP BY id
