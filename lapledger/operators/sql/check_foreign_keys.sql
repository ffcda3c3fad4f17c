SELECT table_name, column_name, id AS missing_id, regexp_replace(column_name, 'id$', 's') AS parent_table,
    count(*) AS row_count
FROM (
    SELECT 'races', 'circuitid', circuitid FROM races
    UNION ALL SELECT 'results', 'raceid', raceid FROM results
    UNION ALL SELECT 'results', 'driverid', driverid FROM results
    UNION ALL SELECT 'results', 'constructorid', constructorid FROM results
    UNION ALL SELECT 'qualifying', 'raceid', raceid FROM qualifying
    UNION ALL SELECT 'qualifying', 'driverid', driverid FROM qualifying
    UNION ALL SELECT 'qualifying', 'constructorid', constructorid FROM qualifying
    UNION ALL SELECT 'lap_times', 'raceid', raceid FROM lap_times
    UNION ALL SELECT 'lap_times', 'driverid', driverid FROM lap_times
    UNION ALL SELECT 'pit_stops', 'raceid', raceid FROM pit_stops
    UNION ALL SELECT 'pit_stops', 'driverid', driverid FROM pit_stops
    UNION ALL SELECT 'constructor_results', 'raceid', raceid FROM constructor_results
    UNION ALL SELECT 'constructor_results', 'constructorid', constructorid FROM constructor_results
    UNION ALL SELECT 'driver_standings', 'raceid', raceid FROM driver_standings
    UNION ALL SELECT 'driver_standings', 'driverid', driverid FROM driver_standings
    UNION ALL SELECT 'constructor_standings', 'raceid', raceid FROM constructor_standings
    UNION ALL SELECT 'constructor_standings', 'constructorid', constructorid FROM constructor_standings
) AS used (table_name, column_name, id)
WHERE id IS NOT NULL AND CASE column_name
    WHEN 'circuitid' THEN id NOT IN (SELECT circuitid FROM circuits)
    WHEN 'raceid' THEN id NOT IN (SELECT raceid FROM races)
    WHEN 'driverid' THEN id NOT IN (SELECT driverid FROM drivers)
    ELSE id NOT IN (SELECT constructorid FROM constructors)
END
GROUP BY ALL
