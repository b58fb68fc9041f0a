-- uses: category_margins
SELECT measure, category,
       max(cell) FILTER (fiscal_year = 2018) AS fy2018, max(cell) FILTER (fiscal_year = 2019) AS fy2019,
       max(cell) FILTER (fiscal_year = 2020) AS fy2020, max(cell) FILTER (fiscal_year = 2021) AS fy2021,
       max(cell) FILTER (fiscal_year = 2022) AS fy2022
FROM category_margins UNPIVOT (cell FOR measure IN (
    manufacturing_cost_millions, net_profit_millions, manufacturing_gross_margin_pct, gross_margin_pct,
    net_profit_gross_sales_margin_pct, net_profit_net_sales_margin_pct))
GROUP BY ALL
