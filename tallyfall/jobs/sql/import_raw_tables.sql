-- uses: raw_cells
SELECT table_name, column_name, column_position, data_type,
       count(present) AS row_count, count(present) - count(cell) AS null_count
FROM raw_cells
GROUP BY ALL
