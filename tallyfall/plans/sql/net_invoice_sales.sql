-- uses: listed_sales, coded_pre_invoice
SELECT s.* EXCLUDE gross, gross::DOUBLE AS gross_sales,
       (gross - gross * pre_invoice_discount_pct)::DOUBLE AS net_invoice_sales
FROM listed_sales AS s LEFT JOIN coded_pre_invoice USING (customer_code, fiscal_year)
