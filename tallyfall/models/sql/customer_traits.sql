-- The three traits by which customer_segments groups customers.
-- uses: coded_pre_invoice, coded_post_invoice
SELECT *
FROM (SELECT customer_code, avg(ln(sold_quantity)) AS mean_log_quantity
      FROM fact_sales_monthly WHERE sold_quantity > 0 GROUP BY ALL)
JOIN (SELECT customer_code, avg(pre_invoice_discount_pct) AS mean_pre_discount
      FROM coded_pre_invoice WHERE pre_invoice_discount_pct BETWEEN 0 AND 1 GROUP BY ALL) USING (customer_code)
JOIN (SELECT customer_code, avg(discounts_pct) AS mean_post_discount
      FROM coded_post_invoice WHERE discounts_pct BETWEEN 0 AND 1 GROUP BY ALL) USING (customer_code)
