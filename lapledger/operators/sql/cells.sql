-- Every field of every raw table, as text.
SELECT 'circuits' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM circuits)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'races' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM races)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'drivers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM drivers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'constructors' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM constructors)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'constructor_results' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM constructor_results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'constructor_standings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM constructor_standings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'driver_standings' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM driver_standings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'results' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'lap_times' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lap_times)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'pit_stops' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM pit_stops)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'qualifying' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM qualifying)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
UNION ALL
SELECT 'statuses' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM statuses)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
