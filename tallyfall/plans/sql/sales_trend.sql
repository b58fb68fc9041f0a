-- uses: categorised_waterfall
WITH cells AS (
    SELECT category, unnest((SELECT generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
                             FROM fact_sales_monthly))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM categorised_waterfall)
), monthly AS (
    SELECT category, month_start, coalesce(sum(gross_sales), 0) AS gross
    FROM cells
    LEFT JOIN (SELECT *, date_trunc('month', date)::DATE AS month_start FROM categorised_waterfall)
        USING (category, month_start)
    GROUP BY ALL
)
SELECT category, month_start, gross::DOUBLE AS gross_sales,
       CASE WHEN count(*) OVER last_twelve = 12 THEN (sum(gross) OVER last_twelve)::DOUBLE / 12 END AS moving_average,
       CASE WHEN count(*) OVER series > 1
            THEN regr_slope(gross, year(month_start) * 12 + month(month_start)) OVER series END AS monthly_slope
FROM monthly
WINDOW series AS (PARTITION BY category), last_twelve AS (PARTITION BY category ORDER BY month_start ROWS 11 PRECEDING)
