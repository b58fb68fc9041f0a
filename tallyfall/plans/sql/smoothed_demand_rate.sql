WITH demands AS (
    SELECT product_code, customer_code, date_trunc('month', date)::DATE AS month_start,
           sum(sold_quantity)::DOUBLE AS size
    FROM fact_sales_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND customer_code IS NOT NULL
    GROUP BY ALL HAVING size > 0
), spaced AS (
    SELECT *, coalesce(datediff('month', lag(month_start) OVER pair, month_start), 1)::DOUBLE AS gap
    FROM demands
    WINDOW pair AS (PARTITION BY product_code, customer_code ORDER BY month_start)
)
SELECT product_code, customer_code, count(*)::INT AS demand_months, max(month_start) AS last_demand_month,
       list_reduce(list(size ORDER BY month_start), lambda so_far, latest: 0.9 * so_far + 0.1 * latest)
           AS smoothed_size,
       list_reduce(list(gap ORDER BY month_start), lambda so_far, latest: 0.9 * so_far + 0.1 * latest)
           AS smoothed_interval,
       smoothed_size / smoothed_interval AS monthly_rate
FROM spaced
GROUP BY product_code, customer_code
