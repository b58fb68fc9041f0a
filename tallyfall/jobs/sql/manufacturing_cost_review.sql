-- uses: category_margins
SELECT * FROM category_margins
