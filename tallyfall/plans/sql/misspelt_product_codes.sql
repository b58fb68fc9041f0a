-- uses: slim_sales
WITH repairs AS (
    SELECT s.product_code, min(p.product_code) AS listed_code
    FROM (SELECT DISTINCT product_code FROM slim_sales) AS s
    JOIN dim_product AS p ON upper(trim(p.product_code, ' ')) = upper(trim(s.product_code, ' '))
    GROUP BY s.product_code
    HAVING count(DISTINCT p.product_code) = 1 AND listed_code <> s.product_code
)
SELECT product_code, listed_code, count(*) AS sales_rows, sum(s.sold_quantity)::BIGINT AS sold_quantity,
       coalesce(sum(s.sold_quantity * price::DECIMAL(38, 10)), 0)::DOUBLE AS gross_sales
FROM slim_sales AS s
JOIN repairs USING (product_code)
LEFT JOIN (SELECT product_code AS listed_code, fiscal_year, min(t.gross_price) AS price
FROM gross_price AS t GROUP BY ALL)
     USING (listed_code, fiscal_year)
WHERE date IS NOT NULL AND s.sold_quantity IS NOT NULL
GROUP BY product_code, listed_code
