-- uses: revenue_by_category
SELECT fiscal_year, (dense_rank() OVER (PARTITION BY fiscal_year ORDER BY gross_sales_millions DESC))::INT AS rank,
       category, gross_sales_millions
FROM revenue_by_category
QUALIFY row_number() OVER (PARTITION BY fiscal_year ORDER BY gross_sales_millions DESC, category) <= 3
