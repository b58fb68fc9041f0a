SELECT (date_trunc('month', max(date)) + INTERVAL 1 MONTH)::DATE AS day_after
FROM fact_sales_monthly WHERE product_code IS NOT NULL AND sold_quantity IS NOT NULL
