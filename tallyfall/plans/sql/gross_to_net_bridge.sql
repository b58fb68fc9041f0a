-- uses: exact_waterfall
SELECT fiscal_year, coalesce(w.channel, 'unknown') AS channel, coalesce(w.platform, 'unknown') AS platform,
       count(*) AS pnl_rows,
       sum(w.gross_sales)::DOUBLE AS gross_sales,
       sum(w.gross_sales * pre_invoice_discount_pct)::DOUBLE AS pre_invoice_discounts,
       sum(w.gross_sales * discounts_pct)::DOUBLE AS post_invoice_discounts,
       sum(w.gross_sales * other_deductions_pct)::DOUBLE AS other_deductions,
       sum(sold_quantity * w.manufacturing_cost::DECIMAL(38, 10))::DOUBLE AS manufacturing,
       sum(w.gross_sales * freight_pct)::DOUBLE AS freight,
       sum(w.gross_sales * other_cost_pct)::DOUBLE AS other_costs,
       sum(w.net_profit)::DOUBLE AS net_profit
FROM exact_waterfall AS w
WHERE w.net_profit IS NOT NULL
GROUP BY ALL
