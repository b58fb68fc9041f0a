-- uses: coded_post_invoice
SELECT raw_customer_code AS customer_code, product_code, date, discounts_pct, other_deductions_pct,
       CASE WHEN d.customer_code IS NULL OR product_code IS NULL OR date IS NULL THEN 'unusable_key'
            ELSE 'no_sale' END AS reason
FROM coded_post_invoice AS d
WHERE NOT EXISTS (
    SELECT 1 FROM fact_sales_monthly AS s
    WHERE s.customer_code = d.customer_code AND s.product_code = d.product_code AND s.date = d.date
)
