WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM r
