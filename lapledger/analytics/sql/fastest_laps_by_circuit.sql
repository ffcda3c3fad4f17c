-- uses: timed_laps, typed_races
SELECT circuitid, (row_number() OVER (PARTITION BY circuitid ORDER BY milliseconds, driverid))::INTEGER AS place,
    driverid, raceid, lap, milliseconds AS best_ms
FROM (
    SELECT * FROM timed_laps JOIN typed_races USING (raceid)
    WHERE circuitid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuitid, driverid ORDER BY milliseconds, raceid, lap) = 1
)
QUALIFY place <= 10
