-- Range and narrowest type of every numeric input column.
SELECT
    table_name,
    column_name,
    min(TRY_CAST(value AS DOUBLE)) AS min_value,
    max(TRY_CAST(value AS DOUBLE)) AS max_value,
    CASE
        WHEN data_type = 'DOUBLE' THEN if(greatest(-min_value, max_value) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value IS NULL THEN if(data_type = 'INTEGER', 'int', 'bigint')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint'
    END AS narrow_type
FROM $input_cells
WHERE data_type != 'VARCHAR'
GROUP BY table_name, column_name, data_type
