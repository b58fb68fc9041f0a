WITH sold AS (
    SELECT date_trunc('month', date)::DATE AS month_start, product_code, customer_code,
           sum(sold_quantity)::BIGINT AS actual
    FROM fact_sales_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL AND sold_quantity IS NOT NULL
    GROUP BY ALL
), planned AS (
    SELECT date_trunc('month', date)::DATE AS month_start, product_code, customer_code,
           sum(forecast_quantity)::BIGINT AS expected
    FROM fact_forecast_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL AND forecast_quantity IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, product_code, customer_code, coalesce(actual, 0) AS sold_quantity,
       coalesce(expected, 0) AS forecast_quantity, forecast_quantity - sold_quantity AS forecast_error,
       CASE WHEN expected IS NULL THEN 'sales_only' WHEN actual IS NULL THEN 'forecast_only' ELSE 'both' END AS found_in
FROM sold FULL JOIN planned USING (month_start, product_code, customer_code)
WHERE month_start <= (SELECT max(month_start) FROM sold)
