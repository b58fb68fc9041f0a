-- uses: slim_sales, coded_pre_invoice, coded_post_invoice
SELECT date, fiscal_year, product_code, customer_code, sold_quantity,
       TRY_CAST(sold_quantity * price::DECIMAL(38, 10) AS DECIMAL(22, 10)) AS gross_sale,
       TRY_CAST(round(gross_sale - gross_sale * pre, 10) AS DECIMAL(22, 10)) AS net_invoice_sale,
       TRY_CAST(round(net_invoice_sale - gross_sale * post, 10) AS DECIMAL(22, 10)) AS net_sale
FROM slim_sales
LEFT JOIN (SELECT product_code, fiscal_year, min(t.gross_price) AS price FROM gross_price AS t GROUP BY ALL)
     USING (product_code, fiscal_year)
LEFT JOIN (SELECT customer_code, fiscal_year, min(pre_invoice_discount_pct) AS pre FROM coded_pre_invoice GROUP BY ALL)
     USING (customer_code, fiscal_year)
LEFT JOIN (SELECT date, product_code, customer_code, min(discounts_pct + other_deductions_pct) AS post
           FROM coded_post_invoice GROUP BY ALL) USING (date, product_code, customer_code)
