-- uses: listed_sales
SELECT * EXCLUDE gross, gross::DOUBLE AS gross_sales FROM listed_sales
