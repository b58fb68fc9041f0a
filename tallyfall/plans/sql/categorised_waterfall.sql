-- Dated waterfall rows, once per dimension row that gives their product a category.
-- uses: exact_waterfall
SELECT w.*, p.category
FROM exact_waterfall AS w JOIN dim_product AS p USING (product_code)
WHERE p.category IS NOT NULL AND w.date IS NOT NULL
