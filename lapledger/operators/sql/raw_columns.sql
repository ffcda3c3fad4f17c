-- Every column of every raw table, with the table's shape.
SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
    row_count, (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count
FROM information_schema.columns
JOIN (
    SELECT 'circuits' AS table_name, count(*) AS row_count FROM circuits
    UNION ALL SELECT 'races', count(*) FROM races
    UNION ALL SELECT 'drivers', count(*) FROM drivers
    UNION ALL SELECT 'constructors', count(*) FROM constructors
    UNION ALL SELECT 'constructor_results', count(*) FROM constructor_results
    UNION ALL SELECT 'constructor_standings', count(*) FROM constructor_standings
    UNION ALL SELECT 'driver_standings', count(*) FROM driver_standings
    UNION ALL SELECT 'results', count(*) FROM results
    UNION ALL SELECT 'lap_times', count(*) FROM lap_times
    UNION ALL SELECT 'pit_stops', count(*) FROM pit_stops
    UNION ALL SELECT 'qualifying', count(*) FROM qualifying
    UNION ALL SELECT 'statuses', count(*) FROM statuses
) USING (table_name)
