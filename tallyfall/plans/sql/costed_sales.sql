-- Sales joined to every lookup but the price.
-- uses: slim_sales, coded_pre_invoice, coded_post_invoice
SELECT s.*, pre_invoice_discount_pct, discounts_pct, other_deductions_pct, m.manufacturing_cost,
       c.market, c.channel, c.platform, freight_pct, other_cost_pct
FROM slim_sales AS s
LEFT JOIN coded_pre_invoice AS pre ON pre.customer_code = s.customer_code AND pre.fiscal_year = s.fiscal_year
LEFT JOIN coded_post_invoice AS post
       ON post.customer_code = s.customer_code AND post.product_code = s.product_code AND post.date = s.date
LEFT JOIN manufacturing_cost AS m ON m.product_code = s.product_code AND m.cost_year = s.fiscal_year
LEFT JOIN dim_customer AS c ON c.customer_code = s.customer_code
LEFT JOIN freight_cost AS f ON f.market = c.market AND f.fiscal_year = s.fiscal_year
