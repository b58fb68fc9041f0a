-- uses: coded_pre_invoice, coded_post_invoice
WITH counted (table_name, key_text, row_count, version_count) AS (
    SELECT 'dim_customer', customer_code::VARCHAR, count(*), count(DISTINCT t)
    FROM dim_customer AS t GROUP BY customer_code
    UNION ALL
    SELECT 'dim_market', market, count(*), count(DISTINCT t) FROM dim_market AS t GROUP BY market
    UNION ALL
    SELECT 'dim_product', product_code, count(*), count(DISTINCT t) FROM dim_product AS t GROUP BY product_code
    UNION ALL
    SELECT 'fact_sales_monthly', date || '|' || product_code || '|' || customer_code, count(*), count(DISTINCT t)
    FROM fact_sales_monthly AS t GROUP BY date, product_code, customer_code
    UNION ALL
    SELECT 'fact_forecast_monthly', date || '|' || product_code || '|' || customer_code, count(*), count(DISTINCT t)
    FROM fact_forecast_monthly AS t GROUP BY date, product_code, customer_code
    UNION ALL
    SELECT 'post_invoice_deductions', date || '|' || product_code || '|' || customer_code, count(*),
           count(DISTINCT [discounts_pct, other_deductions_pct])
    FROM coded_post_invoice GROUP BY date, product_code, customer_code
    UNION ALL
    SELECT 'gross_price', product_code || '|' || fiscal_year, count(*), count(DISTINCT t)
    FROM gross_price AS t GROUP BY product_code, fiscal_year
    UNION ALL
    SELECT 'manufacturing_cost', product_code || '|' || cost_year, count(*), count(DISTINCT t)
    FROM manufacturing_cost AS t GROUP BY product_code, cost_year
    UNION ALL
    SELECT 'freight_cost', market || '|' || fiscal_year, count(*), count(DISTINCT t)
    FROM freight_cost AS t GROUP BY market, fiscal_year
    UNION ALL
    SELECT 'pre_invoice_deductions', customer_code || '|' || fiscal_year, count(*), count(DISTINCT t)
    FROM coded_pre_invoice AS t GROUP BY customer_code, fiscal_year
)
SELECT * FROM counted WHERE key_text IS NOT NULL AND row_count > 1
