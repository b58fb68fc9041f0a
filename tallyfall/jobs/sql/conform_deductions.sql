-- uses: coded_post_invoice
SELECT date, year(date + INTERVAL 4 MONTH)::INT AS fiscal_year, customer_code, raw_customer_code, product_code,
       discounts_pct, other_deductions_pct,
       CASE WHEN raw_customer_code IS NULL OR product_code IS NULL OR date IS NULL THEN 'missing_key'
            WHEN customer_code IS NULL THEN 'bad_customer_code'
            WHEN discounts_pct IS NULL OR other_deductions_pct IS NULL THEN 'missing_rate'
            WHEN discounts_pct NOT BETWEEN 0 AND 1 OR other_deductions_pct NOT BETWEEN 0 AND 1 THEN 'rate_out_of_range'
       END AS reject_reason
FROM coded_post_invoice
