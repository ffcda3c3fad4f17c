SELECT constructorid, driver_a, driver_b, count(*) AS meetings,
    count(*) FILTER (order_a < order_b) AS a_ahead, count(*) FILTER (order_a > order_b) AS b_ahead
FROM (
    SELECT raceid, constructorid, a.driverid AS driver_a, b.driverid AS driver_b,
        min(a.positionorder) AS order_a, min(b.positionorder) AS order_b
    FROM results a JOIN results b USING (raceid, constructorid)
    WHERE a.driverid < b.driverid AND a.positionorder IS NOT NULL AND b.positionorder IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
