-- uses: exact_waterfall
SELECT date_trunc('month', date)::DATE AS month_start,
       CASE WHEN date >= DATE '2021-09-01' THEN 2 ELSE 1 END AS load_number,
       count(*) AS pnl_rows, coalesce(sum(gross_sales), 0)::DOUBLE AS gross_sales,
       coalesce(sum(net_profit), 0)::DOUBLE AS net_profit
FROM exact_waterfall
GROUP BY ALL
