WITH src AS (SELECT file_name, line_no, value, value AS txt FROM sensor_lines),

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
)
SELECT file_name, line_no, f[1] AS id, CAST(ts_txt AS BIGINT) AS timestamp, CAST(t_txt AS DOUBLE) AS temperature
FROM q WHERE ok
