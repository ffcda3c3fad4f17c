-- uses: typed_results, typed_races, speeds
SELECT r.resultid AS race_result_id, strftime(ra.date, '%Y%m%d')::INTEGER AS date_id, r.raceid AS race_id,
    ra.circuitid AS circuit_id, r.driverid AS driver_id, r.constructorid AS constructor_id,
    q.position AS qualifying_position, r.grid AS grid_position, r.position AS finish_position, r.points,
    r.laps AS laps_completed, r.fastestlaptime AS fastest_lap_time, s.value AS fastest_lap_speed,
    r.statusid AS status_id, count(p.stop) AS pit_stops, sum(p.milliseconds) / 1000 AS total_pit_stop_duration
FROM typed_results r
JOIN typed_races ra USING (raceid)
LEFT JOIN qualifying q USING (raceid, driverid)
LEFT JOIN pit_stops p USING (raceid, driverid)
LEFT JOIN speeds s ON s.text = r.fastestlapspeed
GROUP BY ALL
