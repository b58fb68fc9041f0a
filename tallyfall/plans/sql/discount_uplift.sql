-- uses: coded_post_invoice
WITH observed AS (
    SELECT product_code, customer_code, rate::DOUBLE AS rate, ln(units) AS size
    FROM (SELECT date, product_code, customer_code, sum(sold_quantity) AS units
          FROM fact_sales_monthly GROUP BY ALL HAVING units > 0)
    JOIN (SELECT date, product_code, customer_code, min(discounts_pct) AS rate
          FROM coded_post_invoice WHERE discounts_pct BETWEEN 0 AND 1 GROUP BY ALL)
              USING (date, product_code, customer_code)
), centred AS (
    SELECT product_code, customer_code, rate - avg(rate) OVER pair AS x, size - avg(size) OVER pair AS y,
           min(rate) OVER pair < max(rate) OVER pair AS varies
    FROM observed
    WINDOW pair AS (PARTITION BY product_code, customer_code)
)
SELECT category, count(*) AS observations, count(DISTINCT (product_code, customer_code)) AS pair_count,
       CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS slope,
       100 * (exp(slope / 100) - 1) AS uplift_pct_per_point
FROM centred
JOIN (SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL) USING (product_code)
GROUP BY category
