SELECT year, count(*) FILTER (status ILIKE '%brakes%') AS total_retirements,
    100 * total_retirements / count(*) AS retirement_percentage
FROM results JOIN races USING (raceid) LEFT JOIN statuses USING (statusid)
WHERE year IS NOT NULL
GROUP BY year
HAVING total_retirements > 0
