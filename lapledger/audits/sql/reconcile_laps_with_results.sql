-- uses: typed_results
SELECT raceid, driverid, laps_recorded, last_lap, lap_ms, resultid, laps AS result_laps,
    milliseconds AS result_ms,
    CASE
        WHEN resultid IS NULL THEN 'no_result'
        WHEN laps IS NULL OR laps != laps_recorded THEN 'laps_differ'
        WHEN lap_ms = milliseconds THEN 'agrees'
        WHEN lap_ms != milliseconds THEN 'time_differs'
        ELSE 'untimed'
    END AS verdict
FROM (
    SELECT raceid, driverid, count(*) AS laps_recorded, max(lap) AS last_lap, sum(milliseconds)::BIGINT AS lap_ms
    FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL
)
LEFT JOIN (
    SELECT * FROM typed_results QUALIFY row_number() OVER (PARTITION BY raceid, driverid ORDER BY resultid) = 1
) USING (raceid, driverid)
