-- The rows that demand_model predicts, with their actual and planned units.
-- uses: product_demand_series
WITH aged AS (
    SELECT *, datediff('month', month_start, max(month_start) OVER ()) AS age FROM product_demand_series
), plans AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, sum(forecast_quantity)::BIGINT AS planned
    FROM fact_forecast_monthly GROUP BY ALL
)
SELECT product_code, month_start, greatest(units, 0) AS actual_units, greatest(coalesce(planned, 0), 0) AS planned_units
FROM aged LEFT JOIN plans USING (product_code, month_start)
WHERE age < 6 AND product_code IN (SELECT product_code FROM aged WHERE age BETWEEN 6 AND 17 AND units > 0)
