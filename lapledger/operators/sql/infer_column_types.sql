-- uses: raw_columns, cells
WITH kinds AS (
    SELECT table_name, column_name,
        CASE
            WHEN coalesce(cell, '') IN ('', '\N') THEN 'missing'
            WHEN regexp_full_match(cell, '[+-]?\d{1,18}') THEN 'integer'
            WHEN regexp_full_match(cell, '[+-]?\d+\.\d+') THEN 'decimal'
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND year(TRY_CAST(cell AS DATE)) > 0 THEN 'date'
            ELSE 'other'
        END AS kind
    FROM cells
)
SELECT table_name, column_name,
    count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'integer') AS integers,
    count(*) FILTER (kind = 'decimal') AS decimals, count(*) FILTER (kind = 'date') AS dates,
    count(*) FILTER (kind = 'other') AS others,
    CASE string_agg(DISTINCT kind, ' ' ORDER BY kind) FILTER (kind != 'missing')
        WHEN 'integer' THEN 'bigint' WHEN 'decimal' THEN 'double' WHEN 'decimal integer' THEN 'double'
        WHEN 'date' THEN 'date' ELSE 'string'
    END AS inferred_type
FROM raw_columns LEFT JOIN kinds USING (table_name, column_name)
WHERE data_type = 'string'
    AND table_name IN ('races', 'drivers', 'results', 'qualifying', 'lap_times', 'pit_stops')
GROUP BY table_name, column_name
