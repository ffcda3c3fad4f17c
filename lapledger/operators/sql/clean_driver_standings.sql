SELECT driverstandingsid, raceid, driverid, points, position, wins FROM driver_standings
