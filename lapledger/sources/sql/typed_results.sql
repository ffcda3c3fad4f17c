-- uses: whole_numbers
SELECT r.* REPLACE (
    (SELECT value FROM whole_numbers WHERE text = r.number) AS number,
    (SELECT value FROM whole_numbers WHERE text = r.position) AS position,
    (SELECT value FROM whole_numbers WHERE text = r.milliseconds) AS milliseconds,
    (SELECT value FROM whole_numbers WHERE text = r.fastestlap) AS fastestlap,
    (SELECT value FROM whole_numbers WHERE text = r.rank) AS rank
)
FROM results r
