-- uses: normalize_facts
SELECT product_code, customer_code, fiscal_year,
       count(*) FILTER (fact = 'sales') AS sales_rows, count(*) FILTER (fact = 'forecast') AS forecast_rows,
       coalesce(sum(quantity) FILTER (fact = 'sales'), 0)::BIGINT AS sold_quantity,
       coalesce(sum(quantity) FILTER (fact = 'forecast'), 0)::BIGINT AS forecast_quantity
FROM normalize_facts
WHERE product_code IS NOT NULL AND customer_code IS NOT NULL AND fiscal_year IS NOT NULL
GROUP BY ALL
