-- uses: slim_sales, coded_pre_invoice, coded_post_invoice
WITH amounts AS (
    SELECT date, fiscal_year, product_code, customer_code,
           sold_quantity * p.gross_price::DECIMAL(38, 10) AS gross,
           gross * pre_invoice_discount_pct AS pre_invoice, gross * discounts_pct AS post_invoice,
           gross * other_deductions_pct AS other
    FROM slim_sales
    LEFT JOIN gross_price AS p USING (product_code, fiscal_year)
    LEFT JOIN coded_pre_invoice USING (customer_code, fiscal_year)
    LEFT JOIN coded_post_invoice USING (customer_code, product_code, date)
)
SELECT date, fiscal_year, product_code, customer_code, gross::DOUBLE AS gross_sale,
       pre_invoice::DOUBLE AS pre_invoice_discount_amount, post_invoice::DOUBLE AS post_invoice_deduction_amount,
       other::DOUBLE AS other_deduction_amount, (gross - pre_invoice - post_invoice - other)::DOUBLE AS net_sale
FROM amounts
