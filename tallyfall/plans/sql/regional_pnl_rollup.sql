-- uses: exact_waterfall
WITH geography AS (
    SELECT * FROM dim_market QUALIFY row_number() OVER (PARTITION BY market ORDER BY region, sub_zone) = 1
), placed AS (
    SELECT w.*, coalesce(region, 'unknown') AS r, coalesce(sub_zone, 'unknown') AS z, coalesce(w.market, 'unknown') AS m
    FROM exact_waterfall AS w LEFT JOIN geography USING (market)
    WHERE date IS NOT NULL
)
SELECT fiscal_year,
       CASE grouping(r, z, m) WHEN 0 THEN 'market' WHEN 1 THEN 'sub_zone' WHEN 3 THEN 'region'
            ELSE 'total' END AS geo_level,
       coalesce(r, 'all') AS region, coalesce(z, 'all') AS sub_zone, coalesce(m, 'all') AS market, count(*) AS pnl_rows,
       coalesce(sum(gross_sales), 0)::DOUBLE AS gross_sales, coalesce(sum(net_sales), 0)::DOUBLE AS net_sales,
       coalesce(sum(cost_of_goods), 0)::DOUBLE AS cost_of_goods, coalesce(sum(net_profit), 0)::DOUBLE AS net_profit
FROM placed
GROUP BY fiscal_year, ROLLUP (r, z, m)
