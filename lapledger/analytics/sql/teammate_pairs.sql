SELECT DISTINCT a.driverid, b.driverid AS mate
FROM results a JOIN results b USING (raceid, constructorid)
WHERE a.driverid != b.driverid
