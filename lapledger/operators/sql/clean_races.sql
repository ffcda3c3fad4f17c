SELECT raceid, year, round, circuitid, name, date, url FROM races
