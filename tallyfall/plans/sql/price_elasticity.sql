-- uses: slim_sales
WITH yearly AS (
    SELECT *
    FROM (SELECT product_code, customer_code, fiscal_year, avg(sold_quantity) AS q
          FROM slim_sales WHERE sold_quantity > 0 GROUP BY ALL)
    JOIN (SELECT product_code, fiscal_year, (min(t.gross_price)::DECIMAL(38, 10) * 10000000000)::BIGINT AS p
          FROM gross_price AS t WHERE t.gross_price > 0 GROUP BY ALL) USING (product_code, fiscal_year)
), changes AS (
    SELECT a.product_code, ln(a.p / b.p) AS x, ln(a.q / b.q) AS y
    FROM yearly AS a
    JOIN yearly AS b ON b.product_code = a.product_code AND b.customer_code = a.customer_code
                    AND b.fiscal_year = a.fiscal_year - 1
)
SELECT category, count(*) AS observations,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND max(y) - min(y) > 1e-13 THEN corr(y, x) ** 2 END AS r_squared
FROM changes
JOIN (SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL) USING (product_code)
GROUP BY category
