-- uses: slim_sales
WITH bought AS (
    SELECT customer_code, fiscal_year, category, coalesce(sum(sold_quantity), 0) AS units
    FROM slim_sales JOIN dim_product USING (product_code)
    WHERE date IS NOT NULL AND customer_code IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT customer_code, fiscal_year, count(*)::INT AS category_count,
       string_agg(category, ',' ORDER BY units DESC, category) AS category_list
FROM bought
GROUP BY ALL
