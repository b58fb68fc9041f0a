-- uses: slim_sales, judged_corrections
WITH winners AS (
    SELECT * FROM judged_corrections WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY date, product_code, customer_code ORDER BY changed_at DESC,
    change_id DESC) = 1
)
SELECT s.*, NULL::BIGINT AS change_id FROM slim_sales AS s ANTI JOIN winners USING (date, product_code, customer_code)
UNION ALL
SELECT date, year(date + INTERVAL 4 MONTH)::INT, product_code, customer_code, sold_quantity, change_id
FROM winners WHERE change_kind = 'upsert'
