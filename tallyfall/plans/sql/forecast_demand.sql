WITH categories AS (
    SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL
), sold AS (
    SELECT c.category, date_trunc('month', date)::DATE AS month_start, sum(sold_quantity) AS actual
    FROM fact_sales_monthly JOIN categories AS c USING (product_code) WHERE date IS NOT NULL GROUP BY ALL
), planned AS (
    SELECT c.category, date_trunc('month', date)::DATE AS month_start, sum(forecast_quantity) AS expected
    FROM fact_forecast_monthly JOIN categories AS c USING (product_code) GROUP BY ALL
), cells AS (
    SELECT category, unnest((SELECT generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)
                             FROM fact_sales_monthly))::DATE AS month_start
    FROM (SELECT DISTINCT category FROM sold)
), series AS (
    SELECT category, month_start, coalesce(actual, 0)::BIGINT AS sold_quantity,
           coalesce(expected, 0)::BIGINT AS planned_quantity,
           row_number() OVER (PARTITION BY category ORDER BY month_start) AS t,
           count(*) OVER (PARTITION BY category) - 12 AS trained
    FROM cells LEFT JOIN sold USING (category, month_start) LEFT JOIN planned USING (category, month_start)
), lines AS (
    SELECT *, regr_intercept(sold_quantity, t) FILTER (t <= trained) OVER (PARTITION BY category)
              + t * regr_slope(sold_quantity, t) FILTER (t <= trained) OVER (PARTITION BY category) AS line
    FROM series WHERE trained >= 12
), indexed AS (
    SELECT *, coalesce(avg(sold_quantity / line) FILTER (t <= trained AND line > 1e-9)
                       OVER (PARTITION BY category, month(month_start)), 1) AS season
    FROM lines
)
SELECT category, month_start, sold_quantity, planned_quantity,
       greatest(line, 0) * greatest(season, 0) AS predicted_quantity,
       abs(predicted_quantity - sold_quantity) AS model_error, abs(planned_quantity - sold_quantity) AS plan_error
FROM indexed
WHERE t > trained
