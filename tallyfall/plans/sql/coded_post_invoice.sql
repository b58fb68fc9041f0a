-- Post-invoice deductions with integer customer codes beside the raw ones.
SELECT CASE WHEN regexp_full_match(d.customer_code, ' *[0-9]+ *')
            THEN TRY_CAST(d.customer_code AS BIGINT) END AS customer_code,
       d.customer_code AS raw_customer_code, product_code, date, discounts_pct, other_deductions_pct
FROM post_invoice_deductions AS d
