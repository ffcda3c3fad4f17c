-- For every raw row: its table, its id, and why it is quarantined, or null if it is stored.
WITH circuit AS (
    SELECT circuitid AS id,
        if(greatest(length(circuitref), length(name), length(location), length(country), length(url)) > 255,
            'too_long', NULL) AS reason
    FROM circuits
),
driver AS (
    SELECT driverid AS id,
        if(greatest(length(forename), length(surname), length(nationality), length(url)) > 255,
            'too_long', NULL) AS reason
    FROM drivers
),
team AS (
    SELECT constructorid AS id,
        if(greatest(length(name), length(nationality), length(url)) > 255, 'too_long', NULL) AS reason
    FROM constructors
),
race AS (
    SELECT raceid AS id,
        CASE
            WHEN greatest(length(name), length(url)) > 255 THEN 'too_long'
            WHEN circuitid IS NOT NULL AND circuitid NOT IN (SELECT id FROM circuit WHERE reason IS NULL)
                THEN 'orphan'
        END AS reason
    FROM races
),
children (table_name, id, raceid, driverid, constructorid, copy, longest) AS (
    SELECT 'results', resultid, raceid, driverid, constructorid, 1,
        greatest(length(positiontext), length(time), length(fastestlaptime), length(fastestlapspeed))
    FROM results
    UNION ALL
    SELECT 'qualifying', qualifyid, raceid, driverid, constructorid, 1,
        greatest(length(q1), length(q2), length(q3))
    FROM qualifying
    UNION ALL
    SELECT 'lap_times', NULL, raceid, driverid, NULL,
        row_number() OVER (PARTITION BY raceid, driverid, lap), length(time)
    FROM lap_times
    UNION ALL
    SELECT 'pit_stops', NULL, raceid, driverid, NULL, 1, greatest(length(time), length(duration)) FROM pit_stops
    UNION ALL
    SELECT 'constructor_results', NULL, raceid, NULL, constructorid, 1, 0 FROM constructor_results
    UNION ALL
    SELECT 'constructor_standings', NULL, raceid, NULL, constructorid, 1, 0 FROM constructor_standings
    UNION ALL
    SELECT 'driver_standings', NULL, raceid, driverid, NULL, 1, 0 FROM driver_standings
    UNION ALL
    SELECT 'statuses', statusid, NULL, NULL, NULL, 1, length(status) FROM statuses
)
SELECT table_name, id,
    CASE
        WHEN copy > 1 THEN 'repeated'
        WHEN longest > 255 THEN 'too_long'
        WHEN raceid IS NOT NULL AND raceid NOT IN (SELECT id FROM race WHERE race.reason IS NULL)
            OR driverid IS NOT NULL AND driverid NOT IN (SELECT id FROM driver WHERE driver.reason IS NULL)
            OR constructorid IS NOT NULL AND constructorid NOT IN (SELECT id FROM team WHERE team.reason IS NULL)
            THEN 'orphan'
    END AS reason
FROM children
UNION ALL SELECT 'circuits', * FROM circuit
UNION ALL SELECT 'drivers', * FROM driver
UNION ALL SELECT 'constructors', * FROM team
UNION ALL SELECT 'races', * FROM race
