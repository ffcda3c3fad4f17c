-- uses: timed_laps
SELECT *, elapsed_ms - first_value(elapsed_ms) OVER road AS gap_to_leader_ms,
    lag(driverid) OVER road AS ahead_driverid, elapsed_ms - lag(elapsed_ms) OVER road AS gap_ahead_ms
FROM (
    SELECT raceid, driverid, l.lap, sum(e.milliseconds)::BIGINT AS elapsed_ms
    FROM timed_laps l JOIN timed_laps e USING (raceid, driverid)
    WHERE e.lap BETWEEN 1 AND l.lap
    GROUP BY raceid, driverid, l.lap
    HAVING count(*) = l.lap
)
WINDOW road AS (PARTITION BY raceid, lap ORDER BY elapsed_ms, driverid)
