-- uses: raw_columns, cells
SELECT table_name, column_name, ordinal, data_type, row_count, column_count, count(cell) AS non_null,
    max(row_count) - count(cell) AS nulls, count(*) FILTER (cell = '\N') AS sentinels
FROM raw_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
