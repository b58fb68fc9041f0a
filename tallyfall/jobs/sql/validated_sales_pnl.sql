-- uses: slim_sales, coded_pre_invoice, coded_post_invoice
WITH offered AS (
    SELECT s.*,
           (SELECT list(DISTINCT t.gross_price) FROM gross_price AS t
            WHERE t.product_code = s.product_code AND t.fiscal_year = s.fiscal_year AND t.gross_price IS NOT NULL)
                AS prices,
           (SELECT list(DISTINCT pre_invoice_discount_pct) FROM coded_pre_invoice AS t
            WHERE t.customer_code = s.customer_code AND t.fiscal_year = s.fiscal_year
              AND pre_invoice_discount_pct IS NOT NULL) AS pre,
           (SELECT list(DISTINCT [discounts_pct, other_deductions_pct]) FROM coded_post_invoice AS t
            WHERE t.customer_code = s.customer_code AND t.product_code = s.product_code AND t.date = s.date
              AND discounts_pct + other_deductions_pct IS NOT NULL) AS post,
           (SELECT list(DISTINCT t.manufacturing_cost) FROM manufacturing_cost AS t
            WHERE t.product_code = s.product_code AND t.cost_year = s.fiscal_year
              AND t.manufacturing_cost IS NOT NULL) AS costs,
           (SELECT list(DISTINCT market) FROM dim_customer AS t
            WHERE t.customer_code = s.customer_code AND market IS NOT NULL) AS markets
    FROM slim_sales AS s
), checked AS (
    SELECT o.*, freight,
           list_transform([len(prices), len(pre), len(post), len(costs), len(markets), len(freight)],
                          lambda n: coalesce(n, 0)) AS matches,
           list_position(list_transform(matches, lambda n: n = 1), false) AS failed,
           CASE WHEN date IS NULL OR product_code IS NULL OR customer_code IS NULL OR sold_quantity IS NULL
                THEN 'incomplete_row'
                WHEN failed IS NULL THEN 'ok' WHEN matches[failed] = 0 THEN 'missing' ELSE 'conflict' END AS status
    FROM offered AS o
    LEFT JOIN (SELECT market, fiscal_year, list(DISTINCT [freight_pct, other_cost_pct]) AS freight
               FROM freight_cost WHERE freight_pct + other_cost_pct IS NOT NULL GROUP BY ALL) AS f
           ON f.market = markets[1] AND f.fiscal_year = o.fiscal_year
), priced AS (
    SELECT *, CASE WHEN status = 'ok' THEN sold_quantity * prices[1]::DECIMAL(38, 10) END AS gross,
           gross * (1 - pre[1] - post[1][1] - post[1][2]) AS net,
           sold_quantity * costs[1]::DECIMAL(38, 10) + gross * (freight[1][1] + freight[1][2]) AS goods
    FROM checked
)
SELECT date, product_code, customer_code, sold_quantity, status,
       CASE WHEN status <> 'incomplete_row' THEN ['gross_price', 'pre_invoice_deductions', 'post_invoice_deductions',
                                                  'manufacturing_cost', 'dim_customer', 'freight_cost'][failed] END
                                                      AS failed_lookup,
       gross::DOUBLE AS gross_sales, net::DOUBLE AS net_sales, goods::DOUBLE AS cost_of_goods,
       (net - goods)::DOUBLE AS net_profit
FROM priced
