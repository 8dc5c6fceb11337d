WITH r AS (SELECT DISTINCT * FROM readings)
SELECT seq, id, temperature FROM r WHERE id = 'sensor_1'
