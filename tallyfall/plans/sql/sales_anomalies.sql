-- uses: sales_trend, seasonal_index
WITH expected AS (
    SELECT t.category, month_start, gross_sales, moving_average * i.seasonal_index AS expected_sales,
           gross_sales - expected_sales AS residual
    FROM sales_trend AS t JOIN seasonal_index AS i ON i.category = t.category AND i.month_number = month(month_start)
    WHERE moving_average > 0
)
SELECT category, month_start, gross_sales, expected_sales,
       (residual - avg(residual) OVER series) / stddev_samp(residual) OVER series AS z_score,
       CASE WHEN z_score > 0 THEN 'spike' ELSE 'drop' END AS direction
FROM expected
WINDOW series AS (PARTITION BY category)
QUALIFY stddev_samp(residual) OVER series > 1e-13 * max(abs(gross_sales)) OVER series AND abs(z_score) > 3
