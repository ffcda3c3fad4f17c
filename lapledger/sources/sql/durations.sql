-- The lap, pit-stop and qualifying texts that are durations, with their milliseconds.
SELECT text,
    coalesce(parts[-4], 0) * 3600000 + coalesce(parts[-3], 0) * 60000 + parts[-2] * 1000 + parts[-1] AS ms
FROM (
    SELECT text, TRY_CAST(regexp_split_to_array(text, '[:.]') AS BIGINT[]) AS parts
    FROM (
        SELECT time AS text FROM lap_times
        UNION SELECT duration FROM pit_stops
        UNION SELECT unnest([q1, q2, q3]) FROM qualifying
    )
    WHERE regexp_full_match(text, '(\d\d?|\d\d?:\d\d|\d\d?:\d\d:\d\d)\.\d\d\d')
)
