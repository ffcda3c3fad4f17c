SELECT * FROM results ORDER BY resultid LIMIT 20
