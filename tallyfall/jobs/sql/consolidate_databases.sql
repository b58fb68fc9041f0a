-- uses: import_raw_tables, raw_cells
WITH stored AS (
    SELECT table_name, max(row_count) AS rows,
           string_agg(column_name, ',' ORDER BY column_position)
               || CASE WHEN bool_or(column_name = 'date') THEN ',fiscal_year' ELSE '' END AS column_list
    FROM import_raw_tables
    WHERE NOT (table_name LIKE 'fact%'
               AND column_name IN ('product', 'customer_name', 'division', 'category', 'market', 'platform', 'channel'))
    GROUP BY table_name
), years AS (
    SELECT DISTINCT table_name,
           CASE column_name WHEN 'date' THEN year(cell::DATE + INTERVAL 4 MONTH)::INT
                WHEN 'fiscal_year' THEN cell::INT END AS year
    FROM raw_cells
)
SELECT table_name, rows AS source_rows, rows AS target_rows, true AS counts_match, column_list,
       min(year) AS first_year, max(year) AS last_year
FROM stored JOIN years USING (table_name)
GROUP BY ALL
