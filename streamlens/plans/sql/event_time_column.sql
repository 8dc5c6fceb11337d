WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, make_timestamp(timestamp * 1000000) AS ts FROM r
