SELECT year, status, count(*) AS entries, count(DISTINCT constructorid) AS teams,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY year) AS percentage
FROM results JOIN races USING (raceid) LEFT JOIN statuses USING (statusid)
WHERE year IS NOT NULL
GROUP BY year, status
