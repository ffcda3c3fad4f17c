-- uses: kept_columns, cells, days, whole_numbers
SELECT table_name, column_name,
    CASE
        WHEN column_name IN ('date', 'dob') THEN 'date'
        WHEN column_name IN ('number', 'position', 'milliseconds', 'fastestlap', 'rank') THEN 'int'
        ELSE 'varchar(255)'
    END AS declared_type,
    count(cell) AS checked,
    CASE declared_type
        WHEN 'date' THEN count(cell) - count(d.value)
        WHEN 'int' THEN count(cell) - count(w.value)
        ELSE count(*) FILTER (length(cell) > 255)
    END AS violations,
    max(length(cell))::INTEGER AS max_length
FROM kept_columns
LEFT JOIN (SELECT * FROM cells WHERE cell != '\N') USING (table_name, column_name)
LEFT JOIN days d ON d.text = cell
LEFT JOIN whole_numbers w ON w.text = cell
WHERE data_type = 'string'
GROUP BY table_name, column_name
