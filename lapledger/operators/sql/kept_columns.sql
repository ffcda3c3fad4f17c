-- uses: raw_columns
-- The raw columns that staging does not drop.
SELECT * FROM raw_columns
WHERE NOT CASE table_name
    WHEN 'races' THEN column_name = 'time' OR regexp_matches(column_name, '^(fp[123]|quali|sprint)_')
    WHEN 'drivers' THEN column_name IN ('driverref', 'number', 'code')
    WHEN 'constructors' THEN column_name = 'constructorref'
    WHEN 'constructor_results' THEN column_name = 'status'
    ELSE table_name LIKE '%standings' AND column_name = 'positiontext'
END
