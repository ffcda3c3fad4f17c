SELECT raceid, constructorid, published_points, result_points,
    CASE
        WHEN result_points IS NULL THEN 'only_published'
        WHEN published_points IS NULL THEN 'only_results'
        WHEN abs(published_points - result_points) > 0.001 THEN 'points_differ'
    END AS problem
FROM (
    SELECT raceid, constructorid, sum(coalesce(points, 0)) AS published_points
    FROM constructor_results GROUP BY ALL
)
FULL JOIN (SELECT raceid, constructorid, sum(coalesce(points, 0)) AS result_points FROM results GROUP BY ALL)
    USING (raceid, constructorid)
WHERE raceid IS NOT NULL AND constructorid IS NOT NULL AND problem IS NOT NULL
