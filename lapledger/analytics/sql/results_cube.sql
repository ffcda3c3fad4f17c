-- uses: typed_results
SELECT grouping(year, country, nationality)::INTEGER AS rolled_up, year, country, nationality,
    count(*) AS entries, count(DISTINCT driverid) AS drivers, sum(coalesce(points, 0)) AS total_points,
    count(*) FILTER (position = 1) AS wins
FROM typed_results
JOIN races USING (raceid)
LEFT JOIN circuits USING (circuitid)
LEFT JOIN constructors USING (constructorid)
GROUP BY CUBE (year, country, nationality)
HAVING count(*) > 0
