WITH r AS (SELECT DISTINCT * FROM readings)
, s AS (SELECT seq, id, timestamp, (CASE WHEN id = '' THEN [''] WHEN rtrim(id, '_') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(id, '_'), '_') END) AS parts FROM r)
SELECT seq, id, timestamp, CAST(pos AS INTEGER) AS pos, word, CAST(length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM (SELECT seq, id, timestamp, unnest(parts) AS word, generate_subscripts(parts, 1) - 1 AS pos FROM s)
