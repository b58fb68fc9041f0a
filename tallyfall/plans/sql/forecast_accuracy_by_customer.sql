-- uses: forecast_vs_actual
WITH scored AS (
    SELECT customer_code, year(month_start + INTERVAL 4 MONTH)::INT AS fiscal_year,
           sum(f.sold_quantity)::BIGINT AS sold_quantity, sum(f.forecast_quantity)::BIGINT AS forecast_quantity,
           sum(forecast_error)::BIGINT AS net_error, sum(abs(forecast_error))::BIGINT AS absolute_error,
           CASE WHEN sum(f.sold_quantity) > 0 THEN 100 * absolute_error / sum(f.sold_quantity) END AS error_pct,
           CASE WHEN sum(f.sold_quantity) > 0 THEN 100 * net_error / sum(f.sold_quantity) END AS bias_pct
    FROM forecast_vs_actual AS f
    GROUP BY 1, 2
)
SELECT a.*, b.error_pct AS prior_error_pct
FROM scored AS a LEFT JOIN scored AS b ON b.customer_code = a.customer_code AND b.fiscal_year = a.fiscal_year - 1
