-- uses: product_demand_series
WITH plans AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, sum(forecast_quantity) AS planned
    FROM fact_forecast_monthly GROUP BY ALL
), replayed AS (
    SELECT product_code, units, coalesce(planned, 0) AS planned, lag(units) OVER history AS previous,
           sum(units) OVER (history ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS quarter, units_year_before
    FROM product_demand_series LEFT JOIN plans USING (product_code, month_start)
    WINDOW history AS (PARTITION BY product_code ORDER BY month_start)
    QUALIFY count(*) OVER (PARTITION BY product_code) >= 24
        AND row_number() OVER (PARTITION BY product_code ORDER BY month_start DESC) <= 12
), thirds AS (
    SELECT product_code, [3 * sum(abs(planned - units)), 3 * sum(abs(previous - units)),
                          sum(abs(quarter - 3 * units)), 3 * sum(abs(units_year_before - units))] AS errors
    FROM replayed GROUP BY product_code
)
SELECT product_code, errors[1] / 36 AS plan_error, errors[2] / 36 AS last_month_error,
       errors[3] / 36 AS three_month_error, errors[4] / 36 AS last_year_error,
       ['plan', 'last_month', 'three_month', 'last_year'][list_position(errors, list_min(errors))] AS best_method
FROM thirds
