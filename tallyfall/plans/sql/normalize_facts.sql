-- uses: slim_sales, slim_forecasts
SELECT 'sales' AS fact, date, fiscal_year, product_code, customer_code, sold_quantity AS quantity FROM slim_sales
UNION ALL
SELECT 'forecast', * FROM slim_forecasts
