-- What approx_active_customers estimates.
WITH purchases AS (
    SELECT p.category, date_trunc('month', date)::DATE AS month_start, customer_code
    FROM fact_sales_monthly JOIN dim_product AS p USING (product_code)
    WHERE date IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity > 0 AND p.category IS NOT NULL
)
SELECT DISTINCT category, month_start,
       count(DISTINCT customer_code) OVER (PARTITION BY category, month_start) AS month_customers,
       count(DISTINCT customer_code) OVER (PARTITION BY category ORDER BY month_start RANGE INTERVAL 11 MONTH PRECEDING)
           AS trailing_year_customers
FROM purchases
