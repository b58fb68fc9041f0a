-- uses: revenue_by_category, top_categories_by_revenue
SELECT category, fiscal_year, gross_sales_millions
FROM revenue_by_category
WHERE category IN (SELECT category FROM top_categories_by_revenue)
