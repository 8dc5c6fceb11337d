WITH once AS (SELECT seq, any_value(id) AS id, any_value(temperature) AS temperature FROM readings GROUP BY seq),
counted AS (SELECT *, count(*) OVER (PARTITION BY id ORDER BY seq) AS n,
                   last_value(CASE WHEN NOT isnan(temperature) THEN temperature END IGNORE NULLS) OVER (
                     PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_temperature FROM once)
SELECT batches, seq, id, n, temperature, prev_temperature,
       coalesce(NOT isnan(temperature) AND abs(temperature - prev_temperature) > 10, false) AS alert
FROM counted, unnest(['1', '2', 'many']) AS replays(batches)
