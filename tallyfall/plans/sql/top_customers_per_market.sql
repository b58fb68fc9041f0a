-- uses: exact_waterfall
WITH customers AS (
    SELECT fiscal_year, market, customer_code, sum(net_sales) AS net, coalesce(sum(net_profit), 0) AS profit
    FROM exact_waterfall
    WHERE net_sales IS NOT NULL AND market IS NOT NULL
    GROUP BY ALL
)
SELECT fiscal_year, market,
       (row_number() OVER (PARTITION BY fiscal_year, market ORDER BY net DESC, customer_code))::INT
           AS customer_position,
       customer_code, net::DOUBLE AS net_sales, profit::DOUBLE AS net_profit,
       100 * net::DOUBLE / nullif(sum(net) OVER (PARTITION BY fiscal_year, market), 0) AS market_share_pct
FROM customers
QUALIFY customer_position <= 5
