WITH src AS (
  SELECT partition, "offset", "timestamp" AS made, value,
    CASE WHEN value IS NOT NULL AND TRY(decode(value)) IS NOT NULL THEN decode(value) END AS txt
  FROM sensor_messages WHERE topic = 'sensor'),

p AS (
  SELECT *,
    string_split(txt, ',') AS f,
    regexp_replace(string_split(txt, ',')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS ts_txt,
    regexp_replace(string_split(txt, ',')[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t_txt
  FROM src
),
q AS (
  SELECT *,
    txt IS NOT NULL AND len(f) >= 3
      AND regexp_full_match(ts_txt, '[+-]?[0-9]+') AND TRY_CAST(ts_txt AS BIGINT) IS NOT NULL
      AND (regexp_full_match(t_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') OR t_txt = 'NaN')
      AS ok
  FROM p
),
r AS (SELECT partition, "offset", made, f[1] AS id, CAST(ts_txt AS BIGINT) AS t, CAST(t_txt AS DOUBLE) AS temperature FROM q WHERE ok)
SELECT id, count(*) AS cnt,
  arg_max(t, (made, partition, "offset")) FILTER (NOT isnan(temperature)) AS last_timestamp,
  arg_max(temperature, (made, partition, "offset")) FILTER (NOT isnan(temperature)) AS last_temperature,
  max(temperature) FILTER (NOT isnan(temperature)) AS max_temperature
FROM r GROUP BY id
