-- uses: typed_results
WITH totals AS (
    SELECT year, constructorid, count(*) AS entries, sum(coalesce(points, 0)) AS total_points,
        count(*) FILTER (position = 1) AS wins
    FROM typed_results JOIN races USING (raceid)
    WHERE year IS NOT NULL AND constructorid IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY year ORDER BY round(total_points, 3) DESC, wins DESC))::INTEGER AS season_rank,
    (SELECT p.total_points FROM totals p WHERE p.constructorid = t.constructorid AND p.year = t.year - 1)
        AS previous_points
FROM totals t
