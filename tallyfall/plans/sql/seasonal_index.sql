-- uses: sales_trend
SELECT category, month(month_start)::INT AS month_number, count(*)::INT AS months_used,
       avg(gross_sales / moving_average) AS seasonal_index
FROM sales_trend
WHERE moving_average > 0
GROUP BY ALL
