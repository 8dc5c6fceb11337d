WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, timestamp, temperature, arrived_at FROM r
