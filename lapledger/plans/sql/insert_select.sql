SELECT year, constructorid, count(*) AS entries, sum(points) AS total_points
FROM results JOIN races USING (raceid)
GROUP BY year, constructorid
HAVING year IS NOT NULL AND constructorid IS NOT NULL
