SELECT DISTINCT raceid AS race_id, driverid AS driver_id, lap, position, milliseconds / 1000 AS lap_time
FROM lap_times
