-- uses: typed_results
SELECT s.driverstandingsid, s.raceid, s.driverid, s.points, coalesce(sum(r.points), 0) AS expected_points,
    s.wins, count(*) FILTER (r.position = 1) AS expected_wins
FROM driver_standings s
JOIN races upto USING (raceid)
LEFT JOIN (SELECT driverid, year, round, points, position FROM typed_results JOIN races USING (raceid)) r
    ON r.driverid = s.driverid AND r.year = upto.year AND r.round <= upto.round
WHERE s.driverid IS NOT NULL AND upto.year IS NOT NULL AND upto.round IS NOT NULL
GROUP BY s.driverstandingsid, s.raceid, s.driverid, s.points, s.wins
HAVING s.points IS NULL OR s.wins IS NULL OR abs(s.points - expected_points) > 0.001 OR s.wins != expected_wins
