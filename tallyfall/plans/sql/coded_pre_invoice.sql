-- Pre-invoice deductions with integer customer codes.
SELECT CASE WHEN regexp_full_match(customer_code, ' *[0-9]+ *')
            THEN TRY_CAST(customer_code AS BIGINT) END AS customer_code,
       fiscal_year, pre_invoice_discount_pct
FROM pre_invoice_deductions
