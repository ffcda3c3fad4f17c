-- uses: timed_laps, typed_races
WITH daily AS (
    SELECT circuitid, date AS race_date, raceid, driverid, lap, milliseconds AS record_ms
    FROM timed_laps JOIN typed_races USING (raceid)
    WHERE circuitid IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuitid, date ORDER BY milliseconds, raceid, driverid, lap) = 1
)
SELECT *, lag(record_ms) OVER (PARTITION BY circuitid ORDER BY race_date) AS previous_ms
FROM daily d
WHERE NOT EXISTS (
    FROM daily e WHERE e.circuitid = d.circuitid AND e.race_date < d.race_date AND e.record_ms <= d.record_ms
)
