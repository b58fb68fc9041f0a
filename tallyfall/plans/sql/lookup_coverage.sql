-- uses: slim_sales, coded_pre_invoice, coded_post_invoice
WITH matched AS (
    SELECT s.fiscal_year,
           (SELECT count(*) FROM gross_price AS t
            WHERE t.product_code = s.product_code AND t.fiscal_year = s.fiscal_year) AS gross_price,
           (SELECT count(*) FROM coded_pre_invoice AS t
            WHERE t.customer_code = s.customer_code AND t.fiscal_year = s.fiscal_year) AS pre_invoice_deductions,
           (SELECT count(*) FROM coded_post_invoice AS t
            WHERE t.customer_code = s.customer_code AND t.product_code = s.product_code AND t.date = s.date)
               AS post_invoice_deductions,
           (SELECT count(*) FROM manufacturing_cost AS t
            WHERE t.product_code = s.product_code AND t.cost_year = s.fiscal_year) AS manufacturing_cost,
           (SELECT count(*) FROM dim_customer AS t WHERE t.customer_code = s.customer_code) AS dim_customer,
           (SELECT count(*) FROM dim_customer AS c JOIN freight_cost AS t USING (market)
            WHERE c.customer_code = s.customer_code AND t.fiscal_year = s.fiscal_year) AS freight_cost,
           (SELECT count(*) FROM dim_product AS t WHERE t.product_code = s.product_code) AS dim_product
    FROM slim_sales AS s
)
SELECT lookup_table, fiscal_year, count(*) AS sales_rows,
       count(*) FILTER (matches = 0) AS missed_rows, count(*) FILTER (matches > 1) AS multiplied_rows,
       sum(greatest(matches - 1, 0))::BIGINT AS extra_rows
FROM matched UNPIVOT (matches FOR lookup_table IN (COLUMNS(* EXCLUDE fiscal_year)))
GROUP BY ALL
