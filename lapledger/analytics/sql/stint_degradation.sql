-- uses: timed_laps, pit_laps
SELECT raceid, driverid, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
    count(*) FILTER (clean) AS clean_laps, avg(milliseconds) FILTER (clean) AS mean_ms,
    if(clean_laps >= 3, regr_slope(milliseconds, lap) FILTER (clean), NULL) AS slope_ms
FROM (
    SELECT raceid, driverid, l.lap, milliseconds, (1 + count(*) FILTER (p.lap < l.lap))::INTEGER AS stint,
        l.lap != 1 AND count(*) FILTER (p.lap = l.lap) = 0 AS clean
    FROM timed_laps l LEFT JOIN pit_laps p USING (raceid, driverid)
    GROUP BY raceid, driverid, l.lap, milliseconds
)
GROUP BY raceid, driverid, stint
