-- uses: rounded_category_years
SELECT fiscal_year, category, millions AS gross_sales_millions FROM rounded_category_years WHERE measure = 'gross_sales'
