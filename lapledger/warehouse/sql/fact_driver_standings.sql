SELECT raceid AS race_id, driverid AS driver_id, points, position, wins FROM driver_standings
