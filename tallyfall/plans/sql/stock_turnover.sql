WITH counted AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, greatest(on_hand_quantity, 0) AS stock,
           year(date + INTERVAL 4 MONTH)::INT AS fiscal_year
    FROM stock_on_hand WHERE date IS NOT NULL AND on_hand_quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code, month_start ORDER BY date DESC, on_hand_quantity) = 1
), costs AS (
    SELECT product_code, cost_year AS fiscal_year, min(manufacturing_cost)::DECIMAL(25, 10) AS cost
    FROM manufacturing_cost AS m WHERE m.manufacturing_cost IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT product_code, date_trunc('month', date)::DATE AS month_start, sum(sold_quantity)::BIGINT AS units,
           bool_or(sold_quantity > 0) AS moved
    FROM fact_sales_monthly GROUP BY ALL
), valued AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM sold AS s
        WHERE s.moved AND s.product_code = c.product_code
          AND s.month_start BETWEEN c.month_start - INTERVAL 5 MONTH AND c.month_start) AS idle
    FROM counted AS c JOIN costs USING (product_code, fiscal_year)
)
SELECT category, fiscal_year, count(DISTINCT month_start)::INT AS counted_months,
       sum(stock * cost)::DOUBLE / counted_months AS average_stock_value,
       coalesce(sum(stock * cost) FILTER (idle), 0)::DOUBLE / counted_months AS idle_stock_value,
       coalesce(sum(units * cost), 0)::DOUBLE AS cost_of_sales,
       cost_of_sales / nullif(average_stock_value, 0) AS stock_turns
FROM valued
LEFT JOIN sold USING (product_code, month_start)
JOIN (SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL) USING (product_code)
GROUP BY category, fiscal_year
