-- uses: typed_results, typed_races
SELECT date, country, typed_races.name, forename, surname, position::VARCHAR AS rank
FROM typed_results JOIN typed_races USING (raceid) JOIN drivers USING (driverid) JOIN circuits USING (circuitid)
WHERE year = 2019 AND position = 1
