-- Forecasts with their fiscal year.
SELECT date, (year(date) + (month(date) >= 9)::INT)::INT AS fiscal_year, product_code, customer_code, forecast_quantity
FROM fact_forecast_monthly
