-- uses: priced_product_years
WITH ranked AS (
    SELECT fiscal_year, product_code, p * q AS gross, row_number() OVER largest_first AS revenue_position,
           sum(p * q) OVER largest_first AS reached, sum(p * q) OVER (PARTITION BY fiscal_year) AS whole
    FROM priced_product_years
    WHERE p * q > 0
    WINDOW largest_first AS (PARTITION BY fiscal_year ORDER BY p * q DESC, product_code)
)
SELECT fiscal_year, product_code, gross::DOUBLE AS gross_sales, revenue_position,
       100 * reached::DOUBLE / whole AS cumulative_pct,
       CASE WHEN reached - gross < 0.8 * whole THEN 'A' WHEN reached - gross < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
