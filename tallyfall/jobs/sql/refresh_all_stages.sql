-- uses: exact_waterfall
SELECT fiscal_year, count(*) AS pnl_rows, count(w.net_profit) AS complete_rows,
       coalesce(sum(w.sold_quantity), 0)::BIGINT AS sold_quantity,
       coalesce(sum(w.gross_sales), 0)::DOUBLE AS gross_sales,
       coalesce(sum(w.net_invoice_sales), 0)::DOUBLE AS net_invoice_sales,
       coalesce(sum(w.net_sales), 0)::DOUBLE AS net_sales,
       coalesce(sum(w.cost_of_goods), 0)::DOUBLE AS cost_of_goods,
       coalesce(sum(w.net_profit), 0)::DOUBLE AS net_profit
FROM exact_waterfall AS w
GROUP BY fiscal_year
