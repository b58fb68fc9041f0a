-- uses: product_demand_series
WITH lives AS (
    SELECT *, CASE WHEN units > 0 THEN units::HUGEINT END AS demand
    FROM product_demand_series
    WINDOW product AS (PARTITION BY product_code)
    QUALIFY month_start BETWEEN min(month_start) FILTER (units > 0) OVER product
        AND max(month_start) FILTER (units > 0) OVER product
), measured AS (
    SELECT product_code, count(demand)::INT AS demand_months, count(*) / count(demand) AS mean_interval,
           var_pop(demand) / avg(demand) ** 2 AS squared_variation,
           100 * count(*) < 132 * count(demand) AS frequent,
           100 * count(demand) * sum(demand * demand) < 149 * sum(demand) * sum(demand) AS steady,
           CASE WHEN count(*) > 1
                THEN regr_slope(units, datediff('month', DATE '2020-01-01', month_start)) END AS monthly_slope
    FROM lives GROUP BY product_code
)
SELECT product_code, demand_months, mean_interval, squared_variation,
       CASE WHEN frequent AND steady THEN 'smooth' WHEN frequent THEN 'erratic'
            WHEN steady THEN 'intermittent' ELSE 'lumpy' END AS demand_pattern,
       monthly_slope
FROM measured
