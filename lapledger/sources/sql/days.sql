-- The race dates and dates of birth that are real days, with their values.
SELECT text, value
FROM (
    SELECT text, TRY_CAST(regexp_extract(text, '^\s*(\d{4}-\d\d-\d\d)([ T]\d\d?:\d\d.*)?\s*$', 1) AS DATE) AS value
    FROM (SELECT date AS text FROM races UNION SELECT dob FROM drivers)
)
WHERE year(value) > 0
