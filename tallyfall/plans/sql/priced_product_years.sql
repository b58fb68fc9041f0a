-- Each product's yearly quantity q beside its lowest price p.
-- uses: slim_sales
SELECT *
FROM (SELECT product_code, fiscal_year, sum(sold_quantity)::BIGINT AS q FROM slim_sales GROUP BY ALL)
JOIN (SELECT product_code, fiscal_year, min(t.gross_price)::DECIMAL(37, 10) AS p FROM gross_price AS t GROUP BY ALL)
     USING (product_code, fiscal_year)
WHERE q IS NOT NULL AND p IS NOT NULL
