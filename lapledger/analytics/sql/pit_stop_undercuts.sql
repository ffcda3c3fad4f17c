-- uses: pit_laps
WITH places AS (SELECT DISTINCT raceid, driverid, lap, position FROM lap_times),
attempts AS (
    SELECT s.raceid, s.driverid, s.lap AS pit_lap, rival.driverid AS rival_id, min(r.lap) AS rival_pit_lap
    FROM pit_laps s
    JOIN places own ON own.raceid = s.raceid AND own.driverid = s.driverid AND own.lap = s.lap - 1
    JOIN places rival ON rival.raceid = s.raceid AND rival.lap = own.lap AND rival.position = own.position - 1
    JOIN pit_laps r ON r.raceid = s.raceid AND r.driverid = rival.driverid AND r.lap >= s.lap
    GROUP BY ALL
)
SELECT a.*, own.position < rival.position AS gained
FROM attempts a
LEFT JOIN places own ON own.raceid = a.raceid AND own.driverid = a.driverid AND own.lap = rival_pit_lap + 1
LEFT JOIN places rival ON rival.raceid = a.raceid AND rival.driverid = rival_id AND rival.lap = rival_pit_lap + 1
WHERE rival_pit_lap - pit_lap BETWEEN 1 AND 3
