SELECT file_name, line_no, CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length FROM sensor_lines
