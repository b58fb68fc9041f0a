-- The points through which robust_cost_price_fit lays its lines.
SELECT product_code, fiscal_year, category, unit_price, unit_cost
FROM (SELECT product_code, fiscal_year, min(t.gross_price)::DOUBLE AS unit_price
      FROM gross_price AS t WHERE t.gross_price > 0 GROUP BY ALL)
JOIN (SELECT product_code, cost_year AS fiscal_year, min(t.manufacturing_cost)::DOUBLE AS unit_cost
      FROM manufacturing_cost AS t WHERE t.manufacturing_cost > 0 GROUP BY ALL) USING (product_code, fiscal_year)
JOIN (SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL) USING (product_code)
