-- What approx_key_cardinality estimates.
-- uses: monthly_keys
WITH keys AS (
    SELECT table_name, unnest(['product', 'customer', 'pair', 'grain']) AS key_name,
           unnest([[product_code], [customer_code], [product_code, customer_code],
                   [product_code, customer_code, date::VARCHAR]]) AS parts
    FROM monthly_keys
)
SELECT table_name, key_name, count(*) AS keyed_rows, count(DISTINCT parts) AS distinct_keys
FROM keys
WHERE list_count(parts) = len(parts)
GROUP BY ALL
