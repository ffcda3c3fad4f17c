SELECT table_name, key_columns,
    array_to_string([coalesce(part::VARCHAR, 'null') FOR part IN parts], '|') AS key_value,
    CASE WHEN list_count(parts) < len(parts) THEN 'null_key' ELSE 'repeated_key' END AS problem,
    count(*) AS row_count
FROM (
    SELECT 'circuits', 'circuitid', [circuitid] FROM circuits
    UNION ALL
    SELECT 'races', 'raceid', [raceid] FROM races
    UNION ALL
    SELECT 'drivers', 'driverid', [driverid] FROM drivers
    UNION ALL
    SELECT 'constructors', 'constructorid', [constructorid] FROM constructors
    UNION ALL
    SELECT 'constructor_results', 'constructorresultsid', [constructorresultsid] FROM constructor_results
    UNION ALL
    SELECT 'constructor_standings', 'constructorstandingsid', [constructorstandingsid] FROM constructor_standings
    UNION ALL
    SELECT 'driver_standings', 'driverstandingsid', [driverstandingsid] FROM driver_standings
    UNION ALL
    SELECT 'results', 'resultid', [resultid] FROM results
    UNION ALL
    SELECT 'qualifying', 'qualifyid', [qualifyid] FROM qualifying
    UNION ALL
    SELECT 'statuses', 'statusid', [statusid] FROM statuses
    UNION ALL
    SELECT 'lap_times', 'raceid|driverid|lap', [raceid, driverid, lap] FROM lap_times
    UNION ALL
    SELECT 'driver_standings', 'raceid|driverid', [raceid, driverid] FROM driver_standings
    UNION ALL
    SELECT 'constructor_standings', 'raceid|constructorid', [raceid, constructorid] FROM constructor_standings
) AS keyed (table_name, key_columns, parts)
GROUP BY table_name, key_columns, parts
HAVING count(*) > 1 OR list_count(parts) < len(parts)
