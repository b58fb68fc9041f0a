-- uses: sales_pnl
WITH names AS (
    SELECT unnest(['sold_quantity', 'gross_sales', 'net_sales', 'cost_of_goods', 'gross_margin_pct', 'net_profit'])
        AS name,
           unnest(range(1, 7)) AS place
), measures AS (
    SELECT [sold_quantity, gross_sales, net_sales, cost_of_goods, gross_margin_pct, net_profit] AS cells FROM sales_pnl
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, cells[a.place] AS x, cells[b.place] AS y
    FROM names AS a JOIN names AS b ON true LEFT JOIN measures ON cells[a.place] + cells[b.place] IS NOT NULL
)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN max(x) - min(x) > 1e-13 * max(abs(x)) AND max(y) - min(y) > 1e-13 * max(abs(y))
            THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
