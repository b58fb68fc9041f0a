-- uses: cleaned_columns, exact_waterfall, coded_pre_invoice, coded_post_invoice
WITH stored (table_name, no_customer, profit) AS (
    SELECT 'fact_sales_monthly', customer_code IS NULL, net_profit FROM exact_waterfall
    UNION ALL SELECT 'fact_forecast_monthly', customer_code IS NULL, NULL FROM fact_forecast_monthly
    UNION ALL SELECT 'dim_customer', customer_code IS NULL, NULL FROM dim_customer
    UNION ALL SELECT 'dim_market', false, NULL FROM dim_market
    UNION ALL SELECT 'dim_product', false, NULL FROM dim_product
    UNION ALL SELECT 'gross_price', false, NULL FROM gross_price
    UNION ALL SELECT 'manufacturing_cost', false, NULL FROM manufacturing_cost
    UNION ALL SELECT 'freight_cost', false, NULL FROM freight_cost
    UNION ALL SELECT 'pre_invoice_deductions', customer_code IS NULL, NULL FROM coded_pre_invoice
    UNION ALL SELECT 'post_invoice_deductions_18_20', customer_code IS NULL, NULL
    FROM coded_post_invoice WHERE year(date) <= 2020
    UNION ALL SELECT 'post_invoice_deductions_21_22', customer_code IS NULL, NULL
    FROM coded_post_invoice WHERE year(date) > 2020
)
SELECT table_name, count(no_customer) AS row_count, column_list,
       count(*) FILTER (no_customer) AS null_customer_codes, coalesce(sum(profit), 0)::DOUBLE AS net_profit
FROM cleaned_columns LEFT JOIN stored USING (table_name)
GROUP BY ALL
