-- The keys of the three large tables, with codes as text.
SELECT 'fact_sales_monthly' AS table_name, date, product_code, customer_code::VARCHAR AS customer_code
FROM fact_sales_monthly
UNION ALL
SELECT 'fact_forecast_monthly', date, product_code, customer_code::VARCHAR FROM fact_forecast_monthly
UNION ALL
SELECT 'post_invoice_deductions', date, product_code, customer_code FROM post_invoice_deductions
