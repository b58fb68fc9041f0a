-- Each correction once, and whether it can be applied.
SELECT DISTINCT *,
       date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
           AND (change_kind = 'delete' OR (change_kind = 'upsert' AND sold_quantity IS NOT NULL)) AS is_valid
FROM sales_corrections
