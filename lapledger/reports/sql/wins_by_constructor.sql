-- uses: typed_results
SELECT name, count(*) AS wins
FROM typed_results JOIN constructors USING (constructorid)
WHERE position = 1
GROUP BY constructorid, name
