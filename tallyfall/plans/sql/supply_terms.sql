-- uses: review_year
SELECT product_code, lead_time_days, CASE WHEN lot_size > 0 THEN lot_size ELSE 1 END AS lot_size
FROM supplier_lead_times AS t, review_year
WHERE date < day_after AND lead_time_days > 0
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY date DESC, lead_time_days DESC, t.lot_size DESC) = 1
