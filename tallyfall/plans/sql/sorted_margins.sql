-- The margins whose quantiles approx_margin_quantiles estimates.
-- uses: categorised_waterfall
SELECT category, fiscal_year, list_sort(list(100 * net_profit::DOUBLE / net_sales)) AS margins
FROM categorised_waterfall
WHERE net_profit IS NOT NULL AND net_sales <> 0
GROUP BY ALL
