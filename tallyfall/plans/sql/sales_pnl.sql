-- uses: exact_waterfall
SELECT date, fiscal_year, product_code, customer_code, sold_quantity,
       w.gross_sales::DOUBLE AS gross_sales, w.net_invoice_sales::DOUBLE AS net_invoice_sales,
       w.net_sales::DOUBLE AS net_sales, w.cost_of_goods::DOUBLE AS cost_of_goods,
       100 * w.net_profit::DOUBLE / nullif(w.net_sales, 0)::DOUBLE AS gross_margin_pct,
       w.net_profit::DOUBLE AS net_profit
FROM exact_waterfall AS w
