SELECT row_bucket, column_name, count(*) AS row_count, count(*) - count(cell) AS nulls,
    count(*) FILTER (cell = '\N') AS sentinels
FROM (SELECT (resultid - (resultid % 500 + 500) % 500) // 500 AS row_bucket, COLUMNS(*)::VARCHAR FROM results)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (row_bucket)))
GROUP BY ALL
