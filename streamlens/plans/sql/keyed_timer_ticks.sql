WITH r AS (SELECT DISTINCT * FROM readings)
SELECT 'element' AS kind, seq, id, make_timestamp(epoch_us(arrived_at)) AS at, 1 AS value FROM r
UNION ALL
SELECT DISTINCT 'timer' AS kind, NULL::BIGINT AS seq, id, make_timestamp((epoch_us(arrived_at) // 1000 + 5000) * 1000) AS at, 10 AS value FROM readings
