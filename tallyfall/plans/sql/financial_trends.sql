-- uses: category_sums
SELECT a.category, a.fiscal_year,
       (a.unit_costs - b.unit_costs)::DOUBLE / 1e6 AS manufacturing_cost_change,
       (a.gross - b.gross)::DOUBLE / 1e6 AS gross_sales_change,
       (a.net - b.net)::DOUBLE / 1e6 AS net_sales_change,
       (a.profit - b.profit)::DOUBLE / 1e6 AS net_profit_change,
       100 * (a.profit - b.profit)::DOUBLE / nullif(abs(b.profit), 0) AS net_profit_growth_pct
FROM category_sums AS a
LEFT JOIN category_sums AS b ON b.category = a.category AND b.fiscal_year = a.fiscal_year - 1
