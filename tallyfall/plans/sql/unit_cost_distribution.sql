-- uses: categorised_costs
SELECT category, cost_year, count(*) AS cost_rows, min(cost)::DOUBLE AS min_cost,
       quantile_cont(cost::DOUBLE, 0.25) AS lower_quartile, quantile_cont(cost::DOUBLE, 0.5) AS median_cost,
       quantile_cont(cost::DOUBLE, 0.75) AS upper_quartile, max(cost)::DOUBLE AS max_cost,
       stddev_samp(cost) AS cost_stddev
FROM categorised_costs
GROUP BY ALL
