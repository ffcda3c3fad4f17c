-- uses: column_info
SELECT table_name, column_name, nulls FROM column_info
