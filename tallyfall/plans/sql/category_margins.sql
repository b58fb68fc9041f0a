-- uses: category_sums
SELECT category, fiscal_year,
       unit_costs::DOUBLE / 1e6 AS manufacturing_cost_millions, goods::DOUBLE / 1e6 AS cost_of_goods_millions,
       gross::DOUBLE / 1e6 AS gross_sales_millions, net::DOUBLE / 1e6 AS net_sales_millions,
       profit::DOUBLE / 1e6 AS net_profit_millions,
       coalesce(100 * (gross - unit_costs)::DOUBLE / nullif(gross, 0), 0) AS manufacturing_gross_margin_pct,
       coalesce(100 * (gross - goods)::DOUBLE / nullif(gross, 0), 0) AS gross_margin_pct,
       coalesce(100 * profit::DOUBLE / nullif(gross, 0), 0) AS net_profit_gross_sales_margin_pct,
       coalesce(100 * profit::DOUBLE / nullif(net, 0), 0) AS net_profit_net_sales_margin_pct,
       100 * profit::DOUBLE / nullif(sum(profit) OVER (PARTITION BY fiscal_year), 0) AS net_profit_percentage
FROM category_sums
