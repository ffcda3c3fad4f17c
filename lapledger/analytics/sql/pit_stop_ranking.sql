SELECT year, constructorid, count(*) AS stops, min(p.milliseconds) AS best_ms,
    median(p.milliseconds::DOUBLE) AS median_ms,
    (rank() OVER (PARTITION BY year ORDER BY median(p.milliseconds::DOUBLE)))::INTEGER AS season_rank
FROM (SELECT DISTINCT * FROM pit_stops WHERE milliseconds > 0) p
JOIN (SELECT * FROM results QUALIFY resultid = min(resultid) OVER (PARTITION BY raceid, driverid))
    USING (raceid, driverid)
JOIN races USING (raceid)
WHERE year IS NOT NULL AND constructorid IS NOT NULL
GROUP BY year, constructorid
