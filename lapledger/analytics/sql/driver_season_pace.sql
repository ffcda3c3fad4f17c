-- uses: timed_laps
SELECT year, driverid, count(DISTINCT raceid) AS races, count(*) AS laps, min(ratio) AS best_ratio,
    median(ratio) AS median_ratio
FROM (SELECT *, milliseconds / median(milliseconds::DOUBLE) OVER (PARTITION BY raceid) AS ratio FROM timed_laps)
JOIN races USING (raceid)
WHERE year IS NOT NULL
GROUP BY ALL
