-- uses: review_year, supply_terms
-- 1.6448536269514715 is the 95% point of the standard normal distribution.
WITH quantities AS (
    SELECT product_code, date, sold_quantity::BIGINT AS sold, 0 AS planned FROM fact_sales_monthly
    UNION ALL
    SELECT product_code, date, 0, forecast_quantity FROM fact_forecast_monthly
), monthly AS (
    SELECT product_code, sum(sold) AS units, sum(sold - planned) AS excess,
           datediff('month', date, day_after) - 1 AS age
    FROM quantities, review_year
    WHERE product_code IS NOT NULL AND sold - planned IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT product_code, unnest(range(12)) AS age
    FROM (SELECT DISTINCT product_code FROM monthly WHERE age BETWEEN 0 AND 11)
), errors AS (
    SELECT product_code, avg(coalesce(units, 0)) AS monthly_units, avg(coalesce(excess, 0)) AS mean_excess,
           stddev_samp(coalesce(excess, 0)) AS excess_stddev
    FROM cells LEFT JOIN monthly USING (product_code, age)
    GROUP BY product_code
), stock AS (
    SELECT product_code, on_hand_quantity FROM stock_on_hand, review_year
    WHERE date < day_after AND on_hand_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY date DESC, on_hand_quantity) = 1
), known AS (
    SELECT *, coalesce(lead_time_days, 30) / 30 AS lead_months
    FROM errors LEFT JOIN supply_terms USING (product_code) LEFT JOIN stock USING (product_code)
)
SELECT product_code, monthly_units, mean_excess, excess_stddev,
       ceil(greatest(round(mean_excess * lead_months + 1.6448536269514715 * excess_stddev * sqrt(lead_months), 9), 0))
           ::BIGINT AS safety_units,
       lead_time_days, on_hand_quantity,
       CASE WHEN lead_time_days IS NOT NULL THEN on_hand_quantity < safety_units END AS at_risk
FROM known
