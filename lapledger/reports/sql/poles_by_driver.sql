SELECT forename, surname, count(*) AS pole_positions
FROM qualifying JOIN drivers USING (driverid)
WHERE position = 1
GROUP BY driverid, forename, surname
