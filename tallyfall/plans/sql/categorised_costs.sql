-- Unit costs, once per dimension row that gives their product a category.
SELECT category, cost_year, m.manufacturing_cost AS cost
FROM manufacturing_cost AS m JOIN dim_product USING (product_code)
WHERE category IS NOT NULL AND cost_year IS NOT NULL AND m.manufacturing_cost IS NOT NULL
