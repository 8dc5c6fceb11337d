WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM r
