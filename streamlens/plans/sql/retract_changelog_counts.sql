WITH r AS (SELECT DISTINCT * FROM readings)
, c AS (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM r)
SELECT seq, true AS is_add, id, n AS cnt FROM c
UNION ALL
SELECT seq, false AS is_add, id, n - 1 AS cnt FROM c WHERE n > 1
