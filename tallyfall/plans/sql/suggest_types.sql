-- uses: raw_cells
WITH parsed AS (
    SELECT *,
           CASE WHEN data_type IN ('int', 'bigint') OR (data_type = 'string' AND regexp_full_match(cell, ' *[0-9]+ *'))
                   THEN TRY_CAST(cell AS BIGINT) END AS number
    FROM raw_cells
)
SELECT table_name, column_name, count(cell) AS value_count, count(number) AS integer_count,
       CASE WHEN value_count = 0 THEN 'unknown'
            WHEN count(TRY_CAST(number AS SMALLINT)) = value_count THEN 'smallint'
            WHEN count(TRY_CAST(number AS INT)) = value_count THEN 'int'
            WHEN integer_count = value_count THEN 'bigint'
            WHEN data_type = 'date' THEN 'date'
            WHEN data_type LIKE 'decimal%' THEN 'double'
            WHEN 2 * count(DISTINCT cell) <= value_count THEN 'category'
            ELSE 'string' END AS suggested_type
FROM parsed
GROUP BY table_name, column_name, data_type
