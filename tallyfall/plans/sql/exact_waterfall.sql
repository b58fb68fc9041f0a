-- The waterfall in exact decimals, with the lookup values behind each row.
-- uses: costed_sales
SELECT s.*,
       sold_quantity * p.gross_price::DECIMAL(38, 10) AS gross_sales,
       gross_sales * (1 - pre_invoice_discount_pct) AS net_invoice_sales,
       net_invoice_sales - gross_sales * (discounts_pct + other_deductions_pct) AS net_sales,
       sold_quantity * s.manufacturing_cost::DECIMAL(38, 10) + gross_sales * (freight_pct + other_cost_pct)
           AS cost_of_goods,
       net_sales - cost_of_goods AS net_profit
FROM costed_sales AS s
LEFT JOIN gross_price AS p ON p.product_code = s.product_code AND p.fiscal_year = s.fiscal_year
