SELECT constructors.name AS ecurie, forename AS forname, surname, max(year) - min(year) + 1 AS annee,
    min(year) AS debut, max(year) AS fin, count(points) AS nbr_gp
FROM results JOIN constructors USING (constructorid) JOIN drivers USING (driverid) JOIN races USING (raceid)
WHERE lower(rtrim(constructors.name, ' ')) = 'korvessa'
GROUP BY ALL
