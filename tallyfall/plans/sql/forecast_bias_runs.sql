-- uses: forecast_vs_actual
WITH marked AS (
    SELECT *, (lag(month_start) OVER pair = month_start - INTERVAL 1 MONTH
               AND sign(lag(forecast_error) OVER pair) = sign(forecast_error)) IS NOT TRUE AS starts_run
    FROM forecast_vs_actual
    WINDOW pair AS (PARTITION BY product_code, customer_code ORDER BY month_start)
), numbered AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY product_code, customer_code ORDER BY month_start) AS run
    FROM marked
)
SELECT product_code, customer_code, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS run_months, CASE WHEN sum(forecast_error) > 0 THEN 'over' ELSE 'under' END AS direction,
       sum(forecast_error)::BIGINT AS total_error
FROM numbered
GROUP BY product_code, customer_code, run
HAVING run_months >= 6 AND total_error <> 0
