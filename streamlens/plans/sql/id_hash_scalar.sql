WITH r AS (SELECT DISTINCT * FROM readings)
, u AS (
  SELECT seq, id, timestamp,
    flatten(list_transform(regexp_extract_all(id, '(?s).'), lambda c:
      CASE WHEN ord(c) >= 65536 THEN [55296 + ((ord(c) - 65536) >> 10), 56320 + ((ord(c) - 65536) & 1023)]
           ELSE [ord(c)] END)) AS units
  FROM r
), h AS (
  SELECT seq, id, timestamp,
    list_reduce(list_transform(units, lambda x: x::BIGINT), lambda a, x: (a * 31 + x) % 4294967296, 0::BIGINT) AS h
  FROM u
)
SELECT seq, id, timestamp, CAST(((h * 23) % 4294967296 + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS hash_code FROM h
