-- uses: listed_sales, coded_pre_invoice, coded_post_invoice
SELECT s.* EXCLUDE gross, gross::DOUBLE AS gross_sales,
       (gross - gross * pre_invoice_discount_pct)::DOUBLE AS net_invoice_sales,
       (gross - gross * (pre_invoice_discount_pct + discounts_pct + other_deductions_pct))::DOUBLE AS net_sales
FROM listed_sales AS s
LEFT JOIN coded_pre_invoice USING (customer_code, fiscal_year)
LEFT JOIN coded_post_invoice USING (date, product_code, customer_code)
