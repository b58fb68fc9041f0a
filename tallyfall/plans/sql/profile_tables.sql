-- uses: raw_cells
SELECT table_name, column_name, count(present) AS row_count, count(present) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN data_type IN ('string', 'date') THEN min(cell) ELSE arg_min(cell, number) END AS min_value,
       CASE WHEN data_type IN ('string', 'date') THEN max(cell) ELSE arg_max(cell, number) END AS max_value
FROM (SELECT *, TRY_CAST(cell AS DECIMAL(38, 10)) AS number FROM raw_cells)
GROUP BY table_name, column_name, data_type
