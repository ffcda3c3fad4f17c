-- uses: durations
SELECT table_name, raceid, driverid, lap, raw_text, ms AS parsed_ms, milliseconds,
    CASE
        WHEN ms IS NULL THEN 'unreadable'
        WHEN milliseconds IS NULL THEN 'no_milliseconds'
        WHEN ms != milliseconds THEN 'differs'
    END AS problem
FROM (
    SELECT 'lap_times' AS table_name, raceid, driverid, lap, time AS raw_text, milliseconds FROM lap_times
    UNION SELECT 'pit_stops', raceid, driverid, lap, duration, milliseconds FROM pit_stops
)
LEFT JOIN durations ON text = raw_text
WHERE problem IS NOT NULL
