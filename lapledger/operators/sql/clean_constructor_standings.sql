SELECT constructorstandingsid, raceid, constructorid, points, position, wins FROM constructor_standings
