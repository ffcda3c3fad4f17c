SELECT DISTINCT raceid, driverid, lap
FROM pit_stops
WHERE raceid IS NOT NULL AND driverid IS NOT NULL AND lap IS NOT NULL
