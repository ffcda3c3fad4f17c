-- uses: typed_results
SELECT d.driverid, count(resultid) AS entries, count(*) FILTER (position = 1) AS wins,
    count(*) FILTER (position IN (1, 2, 3)) AS podiums, sum(coalesce(points, 0)) AS total_points,
    count(DISTINCT constructorid) AS teams, min(year) AS first_year, max(year) AS last_year,
    (SELECT count(*) FROM qualifying q WHERE q.driverid = d.driverid AND q.position = 1) AS poles,
    (SELECT count(DISTINCT (l.raceid, lap)) FROM lap_times l WHERE l.driverid = d.driverid AND l.position = 1)
        AS laps_led
FROM drivers d LEFT JOIN typed_results USING (driverid) LEFT JOIN races USING (raceid)
GROUP BY d.driverid
