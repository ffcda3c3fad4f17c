-- uses: raw_columns
SELECT DISTINCT table_name, row_count, column_count FROM raw_columns
