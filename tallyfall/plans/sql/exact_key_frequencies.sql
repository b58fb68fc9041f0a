-- The rows of every product and customer code, which approx_frequent_keys estimates for the largest.
-- uses: monthly_keys
SELECT table_name, column_name, value_text, count(*) AS value_rows,
       (sum(count(*)) OVER (PARTITION BY table_name, column_name))::BIGINT AS column_rows
FROM monthly_keys UNPIVOT (value_text FOR column_name IN (product_code, customer_code))
GROUP BY table_name, column_name, value_text
