WITH monthly AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, sum(sold_quantity)::BIGINT AS sold
    FROM fact_sales_monthly
    WHERE date IS NOT NULL AND product_code IS NOT NULL AND sold_quantity IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT product_code,
           unnest(generate_series(min(m.month_start), (SELECT max(month_start) FROM monthly), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM monthly AS m GROUP BY product_code
)
SELECT product_code, month_start, coalesce(sold, 0) AS units,
       (sum(coalesce(sold, 0)) OVER (history ROWS 11 PRECEDING))::BIGINT AS trailing_year_units,
       lag(coalesce(sold, 0), 12) OVER history AS units_year_before
FROM cells LEFT JOIN monthly USING (product_code, month_start)
WINDOW history AS (PARTITION BY product_code ORDER BY month_start)
