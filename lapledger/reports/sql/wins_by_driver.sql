-- uses: typed_results
SELECT forename, surname, count(*) AS victories
FROM typed_results JOIN drivers USING (driverid)
WHERE position = 1
GROUP BY driverid, forename, surname
