-- The texts in the number columns of results that are whole 32-bit numbers, with their values.
SELECT text, CAST(amount AS INTEGER) AS value
FROM (
    SELECT text, TRY_CAST(text AS DOUBLE) AS amount
    FROM (SELECT DISTINCT unnest([number, position, milliseconds, fastestlap, rank]) AS text FROM results)
    WHERE regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
)
WHERE amount = floor(amount) AND amount BETWEEN -2147483648 AND 2147483647
