-- uses: durations
SELECT *, best_ms - min(best_ms) OVER (PARTITION BY raceid) AS gap_ms,
    (rank() OVER (PARTITION BY raceid ORDER BY best_ms))::INTEGER AS time_rank
FROM (
    SELECT qualifyid, raceid, driverid, ms AS best_ms, best_session
    FROM (UNPIVOT qualifying ON q1, q2, q3 INTO NAME best_session VALUE text) JOIN durations USING (text)
    WHERE raceid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY qualifyid ORDER BY ms, best_session DESC) = 1
)
