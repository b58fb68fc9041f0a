-- Gross sales and profit of every year and category, in millions rounded half to even to four places.
-- uses: slim_sales, categorised_waterfall
WITH cells AS (
    SELECT category, unnest((SELECT list(DISTINCT fiscal_year) FROM slim_sales WHERE date IS NOT NULL)) AS fiscal_year
    FROM (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL)
), sums AS (
    SELECT fiscal_year, category, unnest(['gross_sales', 'net_profit']) AS measure,
           unnest([coalesce(sum(gross_sales), 0)::DECIMAL(38, 20), coalesce(sum(net_profit), 0)]) AS amount
    FROM cells LEFT JOIN categorised_waterfall USING (fiscal_year, category)
    GROUP BY fiscal_year, category
)
SELECT fiscal_year, category, measure,
       sign(amount) * (abs(amount) - abs(amount) % 200
           + CASE WHEN abs(amount) % 200 <= 50 THEN 0 WHEN abs(amount) % 200 < 150 THEN 100 ELSE 200 END)::BIGINT
           / 1e6 AS millions
FROM sums
