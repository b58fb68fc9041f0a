-- uses: slim_sales
WITH sums AS (
    SELECT category, s.fiscal_year, sum(sold_quantity)::BIGINT AS units,
           sum(sold_quantity * p.gross_price::DECIMAL(38, 10)) AS gross,
           sum(sold_quantity * m.manufacturing_cost::DECIMAL(38, 10)) AS spend
    FROM slim_sales AS s
    JOIN gross_price AS p USING (product_code, fiscal_year)
    JOIN dim_product USING (product_code)
    JOIN manufacturing_cost AS m ON m.product_code = s.product_code AND m.cost_year = s.fiscal_year
    WHERE sold_quantity IS NOT NULL AND p.gross_price IS NOT NULL AND m.manufacturing_cost IS NOT NULL
      AND category IS NOT NULL
    GROUP BY ALL
)
SELECT category, fiscal_year, units AS sold_quantity, gross::DOUBLE AS gross_sales,
       spend::DOUBLE AS manufacturing_spend,
       spend::DOUBLE / nullif(units, 0) AS cost_per_unit,
       coalesce(100 * (gross - spend)::DOUBLE / nullif(gross, 0), 0) AS manufacturing_gross_margin_pct
FROM sums
