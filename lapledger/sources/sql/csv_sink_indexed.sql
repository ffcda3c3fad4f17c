SELECT row_number() OVER (ORDER BY raceid, driverid, lap) - 1 AS row_index, * REPLACE (nullif(time, '') AS time)
FROM lap_times
