-- uses: review_year, supply_terms, safety_stock
WITH RECURSIVE demand AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, sum(forecast_quantity)::BIGINT AS units
    FROM fact_forecast_monthly WHERE forecast_quantity IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT product_code, (day_after - INTERVAL 1 MONTH)::DATE AS month_start, s.lead_time_days, lot_size, safety_units,
           0::BIGINT AS opening_units, 0::BIGINT AS demand_units, 0::BIGINT AS order_units,
           on_hand_quantity::BIGINT AS closing_units
    FROM safety_stock AS s JOIN supply_terms USING (product_code), review_year
    WHERE at_risk IS NOT NULL
    UNION ALL
    SELECT s.product_code, (s.month_start + INTERVAL 1 MONTH)::DATE, lead_time_days, lot_size, safety_units,
           closing_units, greatest(units, 0) AS needed,
           (greatest(safety_units + needed - closing_units, 0) + lot_size - 1) // lot_size * lot_size AS ordered,
           closing_units + ordered - needed
    FROM steps AS s
    LEFT JOIN demand AS d ON d.product_code = s.product_code AND d.month_start = s.month_start + INTERVAL 1 MONTH
    WHERE s.month_start < (SELECT max(month_start) FROM demand)
)
SELECT steps.*, CASE WHEN order_units > 0 THEN month_start - lead_time_days END AS order_by,
       coalesce(order_by < day_after, false) AS is_overdue
FROM steps, review_year
WHERE month_start >= day_after
