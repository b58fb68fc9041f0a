-- uses: category_financials
WITH pairs AS (
    SELECT column_a, column_b,
           CASE column_a WHEN 'net_profit_millions' THEN net_profit_millions ELSE manufacturing_cost_millions END AS x,
           CASE column_b WHEN 'net_profit_millions' THEN net_profit_millions ELSE manufacturing_cost_millions END AS y
    FROM (VALUES ('manufacturing_cost_millions', 'manufacturing_cost_millions'),
                 ('manufacturing_cost_millions', 'net_profit_millions'),
                 ('net_profit_millions', 'manufacturing_cost_millions'),
                 ('net_profit_millions', 'net_profit_millions')) AS names (column_a, column_b)
    LEFT JOIN category_financials ON true
)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY ALL
