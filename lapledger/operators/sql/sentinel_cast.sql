-- uses: speeds
SELECT resultid, fastestlapspeed AS raw_text, value AS speed,
    CASE
        WHEN coalesce(fastestlapspeed, '\N') = '\N' THEN 'missing' WHEN value IS NULL THEN 'bad' ELSE 'value'
    END AS state
FROM results LEFT JOIN speeds ON text = fastestlapspeed
