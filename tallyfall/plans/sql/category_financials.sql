-- uses: category_margins
SELECT category, fiscal_year, COLUMNS('_millions$') FROM category_margins
