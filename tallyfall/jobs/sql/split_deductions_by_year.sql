WITH years AS (
    SELECT year(date)::INT AS calendar_year,
           'post_invoice_deductions_' || CASE WHEN year(date) <= 2020 THEN '18_20' ELSE '21_22' END AS table_name,
           count(*) AS row_count
    FROM post_invoice_deductions WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(row_count) OVER (PARTITION BY table_name))::BIGINT AS table_rows FROM years
