-- Exact sums per category and year, after a second lookup of the unit cost.
-- uses: categorised_waterfall
SELECT category, fiscal_year, coalesce(sum(m.manufacturing_cost), 0) AS unit_costs,
       coalesce(sum(cost_of_goods), 0) AS goods, coalesce(sum(gross_sales), 0) AS gross,
       coalesce(sum(net_sales), 0) AS net, coalesce(sum(net_profit), 0) AS profit
FROM categorised_waterfall AS w
LEFT JOIN manufacturing_cost AS m ON m.product_code = w.product_code AND m.cost_year = w.fiscal_year
GROUP BY category, fiscal_year
