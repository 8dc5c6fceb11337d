WITH s AS (SELECT file_name, line_no, (CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ','), ',') END) AS parts FROM sensor_lines)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, field
FROM (SELECT file_name, line_no, unnest(parts) AS field, generate_subscripts(parts, 1) - 1 AS pos FROM s)
