-- uses: teammate_pairs
WITH RECURSIVE reached (driverid, origin) AS (
    SELECT DISTINCT driverid, driverid FROM results WHERE driverid IS NOT NULL
    UNION
    SELECT mate, origin FROM reached JOIN teammate_pairs USING (driverid) WHERE origin < mate
)
SELECT driverid, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size,
    (SELECT count(*) FROM teammate_pairs p WHERE p.driverid = reached.driverid) AS teammates
FROM reached
GROUP BY driverid
