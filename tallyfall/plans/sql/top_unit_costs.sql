-- uses: categorised_costs
SELECT (row_number() OVER (ORDER BY avg(cost) DESC, category, cost_year))::INT AS cost_position,
       category, cost_year, avg(cost) AS avg_manufacturing_cost
FROM categorised_costs
GROUP BY category, cost_year
QUALIFY cost_position <= 10
