-- uses: typed_races
WITH dated AS (
    SELECT resultid, driverid, date, points, positionorder
    FROM results JOIN typed_races USING (raceid)
    WHERE driverid IS NOT NULL AND date IS NOT NULL
)
SELECT r.resultid, r.driverid, r.date AS race_date,
    count(*) FILTER (r.date - h.date <= 365) AS prior_entries,
    coalesce(sum(h.points) FILTER (r.date - h.date <= 365), 0) AS prior_points,
    avg(h.positionorder) FILTER (r.date - h.date <= 365) AS prior_mean_order,
    min(r.date - h.date)::INTEGER AS days_since_last
FROM dated r LEFT JOIN dated h ON h.driverid = r.driverid AND h.date < r.date
GROUP BY r.resultid, r.driverid, r.date
