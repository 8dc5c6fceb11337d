WITH t AS (SELECT line_id, file_name, (CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS words FROM text_lines),
o AS (SELECT line_id, file_name, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM t)
SELECT word, count(*) AS count FROM o GROUP BY word
