-- The fastest-lap speed texts that are finite numbers, with their values.
SELECT DISTINCT fastestlapspeed AS text, TRY_CAST(fastestlapspeed AS DOUBLE) AS value
FROM results
WHERE regexp_full_match(fastestlapspeed, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
    AND isfinite(TRY_CAST(fastestlapspeed AS DOUBLE))
