-- uses: cells
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT 'circuits' AS table_name, unnest(['lat', 'lng', 'alt']) AS column_name
    UNION ALL SELECT 'races', unnest(['year', 'round'])
    UNION ALL SELECT 'results', unnest(['grid', 'positionorder', 'points', 'laps'])
    UNION ALL SELECT 'lap_times', unnest(['lap', 'position', 'milliseconds'])
    UNION ALL SELECT 'pit_stops', unnest(['stop', 'lap', 'milliseconds'])
)
LEFT JOIN (SELECT *, nullif(TRY_CAST(cell AS DOUBLE), 'NaN') AS x FROM cells) USING (table_name, column_name)
GROUP BY ALL
