SELECT circuits.name, country, count(*) AS race_count
FROM races JOIN circuits USING (circuitid)
GROUP BY circuitid, circuits.name, country
