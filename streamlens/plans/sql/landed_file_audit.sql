WITH fields AS (SELECT *, string_split(value, ',') AS f FROM sensor_lines),
parsed AS (SELECT *, coalesce(len(f) >= 3
             AND regexp_full_match(trim(f[2], E' \t\r'), '[+-]?[0-9]+') AND try_cast(trim(f[2], E' \t\r') AS BIGINT) IS NOT NULL
             AND regexp_full_match(trim(f[3], E' \t\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'), false) AS ok FROM fields),
files AS (SELECT file_name, min(landed_at) AS landed_at, count(*) AS lines, count(*) FILTER (ok) AS parsed,
                 list((line_no, value) ORDER BY line_no) AS content FROM parsed GROUP BY file_name),
firsts AS (SELECT *, first_value(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original FROM files)
SELECT file_name, landed_at, lines, parsed, lines - parsed AS rejected, nullif(original, file_name) AS copy_of FROM firsts
