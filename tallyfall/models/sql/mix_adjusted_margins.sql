-- Even steps refit the product effects and odd steps the customer effects.
-- uses: sales_pnl
WITH RECURSIVE fitted (step, product_code, customer_code, weight, margin, overall, product_effect, customer_effect) AS (
    SELECT 0, product_code, customer_code, gross_sales, 100 * net_profit / gross_sales,
           100 * sum(net_profit) OVER () / sum(gross_sales) OVER (), 0::DOUBLE, 0::DOUBLE
    FROM sales_pnl WHERE gross_sales > 0 AND net_profit IS NOT NULL
    UNION ALL
    SELECT step + 1, product_code, customer_code, weight, margin, overall,
           CASE step % 2 WHEN 1 THEN product_effect
                ELSE sum(weight * (margin - overall - customer_effect)) OVER product / sum(weight) OVER product END,
           CASE step % 2 WHEN 0 THEN customer_effect
                ELSE sum(weight * (margin - overall - product_effect)) OVER customer / sum(weight) OVER customer END
    FROM fitted WHERE step < 20
    WINDOW product AS (PARTITION BY product_code), customer AS (PARTITION BY customer_code)
)
SELECT 'product' AS entity_kind, product_code AS entity_code, sum(weight * margin) / sum(weight) AS raw_margin_pct,
       max(overall + product_effect) AS adjusted_margin_pct
FROM fitted WHERE step = 20 GROUP BY product_code
UNION ALL
SELECT 'customer', customer_code::VARCHAR, sum(weight * margin) / sum(weight), max(overall + customer_effect)
FROM fitted WHERE step = 20 GROUP BY customer_code
