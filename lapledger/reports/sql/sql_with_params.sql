SELECT year, circuitid, count(*) AS entries, sum(points) AS total_points, 'it''s :first_year; --' AS label
FROM results JOIN races USING (raceid)
WHERE year BETWEEN 2017 AND 2022
GROUP BY year, circuitid
