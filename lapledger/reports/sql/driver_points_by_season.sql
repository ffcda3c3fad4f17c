SELECT year, sum(points) AS total_points
FROM results JOIN races USING (raceid) JOIN drivers USING (driverid)
WHERE lower(rtrim(forename, ' ')) = 'tavrin' AND lower(rtrim(surname, ' ')) = 'oskelmund'
GROUP BY year
