-- uses: exact_waterfall
WITH monthly AS (
    SELECT customer_code, date_trunc('month', date)::DATE AS month_start, sum(net_sales) AS net,
           bool_or(sold_quantity > 0) AS bought
    FROM exact_waterfall WHERE date IS NOT NULL AND customer_code IS NOT NULL GROUP BY ALL
), followed AS (
    SELECT customer_code, min(month_start) AS cohort_month,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM monthly WHERE bought),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly WHERE bought GROUP BY customer_code
), states AS (
    SELECT *, coalesce(bought, false) AS active,
           lag(active) OVER (PARTITION BY customer_code ORDER BY month_start) AS was_active
    FROM followed LEFT JOIN monthly USING (customer_code, month_start)
)
SELECT cohort_month, month_start, count(*) AS cohort_customers, count(*) FILTER (active) AS active_customers,
       count(*) FILTER (was_active AND NOT active) AS lapsed_customers,
       count(*) FILTER (active AND NOT was_active) AS returned_customers,
       100 * active_customers / cohort_customers AS retention_pct, coalesce(sum(net), 0)::DOUBLE AS net_sales
FROM states
GROUP BY cohort_month, month_start
