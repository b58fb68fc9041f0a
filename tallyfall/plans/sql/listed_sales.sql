-- Sales at their list price, as an exact decimal.
-- uses: slim_sales
SELECT s.*, sold_quantity * p.gross_price::DECIMAL(38, 10) AS gross
FROM slim_sales AS s LEFT JOIN gross_price AS p USING (product_code, fiscal_year)
