-- uses: days
SELECT table_name, row_id, raw_text, value AS parsed
FROM (
    SELECT 'races' AS table_name, raceid AS row_id, date AS raw_text FROM races
    UNION ALL SELECT 'drivers', driverid, dob FROM drivers
)
LEFT JOIN days ON text = raw_text
