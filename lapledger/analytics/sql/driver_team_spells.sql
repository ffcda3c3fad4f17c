WITH used AS (
    SELECT driverid, constructorid, year, points
    FROM results JOIN races USING (raceid)
    WHERE driverid IS NOT NULL AND constructorid IS NOT NULL AND year IS NOT NULL
),
starts AS (
    SELECT DISTINCT driverid, constructorid, year
    FROM used u
    WHERE NOT EXISTS (
        FROM used p WHERE p.driverid = u.driverid AND p.constructorid = u.constructorid AND p.year = u.year - 1
    )
)
SELECT u.driverid, u.constructorid, s.year AS first_year, max(u.year) AS last_year,
    (rank() OVER (PARTITION BY u.driverid, u.constructorid ORDER BY s.year))::INTEGER AS spell_number,
    count(*) AS entries, sum(coalesce(points, 0)) AS total_points
FROM used u
ASOF JOIN starts s ON s.driverid = u.driverid AND s.constructorid = u.constructorid AND u.year >= s.year
GROUP BY u.driverid, u.constructorid, s.year
