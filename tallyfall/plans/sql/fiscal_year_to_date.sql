-- uses: exact_waterfall
WITH monthly AS (
    SELECT customer_code, date_trunc('month', date)::DATE AS month_start, fiscal_year, sum(net_sales) AS net
    FROM exact_waterfall WHERE net_sales IS NOT NULL GROUP BY ALL
), to_date AS (
    SELECT *, sum(net) OVER (PARTITION BY customer_code, fiscal_year ORDER BY month_start) AS this_year,
           (SELECT coalesce(sum(e.net), 0) FROM monthly AS e
            WHERE e.customer_code = m.customer_code AND e.fiscal_year = m.fiscal_year - 1
              AND e.month_start <= m.month_start - INTERVAL 1 YEAR) AS last_year
    FROM monthly AS m
)
SELECT customer_code, month_start, fiscal_year, net::DOUBLE AS net_sales, this_year::DOUBLE AS ytd_net_sales,
       last_year::DOUBLE AS prior_ytd_net_sales,
       CASE WHEN last_year > 0 THEN 100 * (this_year - last_year)::DOUBLE / last_year END AS growth_pct
FROM to_date
