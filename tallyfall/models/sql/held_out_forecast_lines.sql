-- The rows that shortfall_risk_model scores, with their outcomes.
-- uses: forecast_vs_actual
SELECT month_start, product_code, customer_code, forecast_quantity, sold_quantity > forecast_quantity AS exceeded
FROM forecast_vs_actual
WHERE found_in <> 'sales_only' AND month_start > (SELECT max(month_start) - INTERVAL 12 MONTH FROM forecast_vs_actual)
