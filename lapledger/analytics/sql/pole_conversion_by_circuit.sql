-- uses: typed_results
SELECT circuitid, circuits.name, count(*) AS poles, count(*) FILTER (finish = 1) AS wins,
    count(*) FILTER (finish IN (1, 2, 3)) AS podiums, count(*) - count(finish) AS unclassified,
    100 * wins / poles AS win_percentage
FROM (
    SELECT raceid, driverid, min(r.position) AS finish
    FROM qualifying q LEFT JOIN typed_results r USING (raceid, driverid)
    WHERE q.position = 1 AND driverid IS NOT NULL
    GROUP BY ALL
)
JOIN races USING (raceid) JOIN circuits USING (circuitid)
GROUP BY circuitid, circuits.name
