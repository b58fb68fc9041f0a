-- uses: raw_cells
SELECT table_name, column_name, cell AS value_text, count(*) AS row_count,
       (dense_rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC))::INT AS frequency_rank
FROM raw_cells
WHERE cell IS NOT NULL
  AND table_name <> 'pre_invoice_deductions'
  AND CASE WHEN table_name LIKE 'dim%' THEN column_name NOT LIKE '%code'
           WHEN table_name LIKE 'fact%' THEN column_name LIKE '%code'
           ELSE column_name IN ('product_code', 'customer_code', 'market', 'fiscal_year', 'cost_year') END
GROUP BY table_name, column_name, cell
