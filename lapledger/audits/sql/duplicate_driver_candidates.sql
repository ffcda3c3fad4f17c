-- uses: typed_drivers
-- DuckDB counts edits in bytes, so the letters of each pair are first mapped to single-byte characters.
WITH people AS (
    SELECT driverid, dob, lower(trim(forename, ' ')) AS forename, lower(trim(surname, ' ')) AS surname
    FROM typed_drivers
),
pairs AS (
    SELECT a.driverid AS driver_a, b.driverid AS driver_b, dob,
        string_split(a.surname, '') AS x, string_split(b.surname, '') AS y
    FROM people a JOIN people b USING (dob, forename)
    WHERE a.driverid < b.driverid AND forename != '' AND a.surname != '' AND b.surname != ''
)
SELECT * FROM (
    SELECT driver_a, driver_b, dob,
        levenshtein(
            array_to_string([chr(list_position(x || y, letter)) FOR letter IN x], ''),
            array_to_string([chr(list_position(x || y, letter)) FOR letter IN y], '')
        )::INTEGER AS distance
    FROM pairs
)
WHERE distance <= 2
