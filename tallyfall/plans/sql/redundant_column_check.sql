WITH facts AS (
    SELECT 'fact_sales_monthly' AS table_name, * FROM fact_sales_monthly
    UNION ALL
    SELECT 'fact_forecast_monthly', * FROM fact_forecast_monthly
), verdicts AS (
    SELECT table_name, p.*, c.*
    FROM facts AS f,
    LATERAL (SELECT bool_or(d.product IS NOT DISTINCT FROM f.product) AS product,
                    bool_or(d.division IS NOT DISTINCT FROM f.division) AS division,
                    bool_or(d.category IS NOT DISTINCT FROM f.category) AS category
             FROM dim_product AS d WHERE d.product_code = f.product_code) AS p,
    LATERAL (SELECT bool_or(d.market IS NOT DISTINCT FROM f.market) AS market,
                    bool_or(d.platform IS NOT DISTINCT FROM f.platform) AS platform,
                    bool_or(d.channel IS NOT DISTINCT FROM f.channel) AS channel,
                    bool_or(d.customer IS NOT DISTINCT FROM f.customer_name) AS customer_name
             FROM dim_customer AS d WHERE d.customer_code = f.customer_code) AS c
), cells AS (
    SELECT *, true AS present
    FROM verdicts UNPIVOT INCLUDE NULLS (agrees FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), checked AS (
    SELECT table_name,
           unnest(['product', 'division', 'category', 'market', 'platform', 'channel', 'customer_name']) AS column_name
    FROM (VALUES ('fact_sales_monthly'), ('fact_forecast_monthly')) AS t (table_name)
)
SELECT table_name, column_name, count(present) FILTER (agrees) AS agreeing_rows,
       count(present) FILTER (NOT agrees) AS differing_rows, count(present) FILTER (agrees IS NULL) AS unmatched_rows
FROM checked LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
