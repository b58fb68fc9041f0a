-- uses: financial_trends
WITH pairs AS (
    SELECT measure, manufacturing_cost_change AS x,
           CASE measure WHEN 'gross_sales' THEN gross_sales_change WHEN 'net_sales' THEN net_sales_change
                        ELSE net_profit_change END AS y
    FROM (VALUES ('gross_sales'), ('net_sales'), ('net_profit')) AS measures (measure)
    LEFT JOIN financial_trends ON true
)
SELECT measure, count(x) AS pair_count, count(*) FILTER ((x > 0 AND y > 0) OR (x < 0 AND y < 0)) AS same_direction,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs
GROUP BY measure
