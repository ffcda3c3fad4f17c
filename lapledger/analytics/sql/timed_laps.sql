SELECT DISTINCT raceid, driverid, lap, milliseconds FROM lap_times WHERE milliseconds > 0
