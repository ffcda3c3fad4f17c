WITH led AS (SELECT DISTINCT raceid, driverid, lap FROM lap_times WHERE position = 1),
starts AS (FROM led EXCEPT SELECT raceid, driverid, lap + 1 FROM led),
ends AS (FROM led EXCEPT SELECT raceid, driverid, lap - 1 FROM led)
SELECT s.raceid, s.driverid, s.lap AS first_lap, e.lap AS last_lap, (e.lap - s.lap + 1)::BIGINT AS laps_led,
    e.lap = (SELECT max(lap) FROM lap_times l WHERE l.raceid = s.raceid) AS to_the_end
FROM starts s ASOF JOIN ends e ON e.raceid = s.raceid AND e.driverid = s.driverid AND s.lap <= e.lap
