-- Every cell of the ten raw tables as text. The columns of an empty table get one row that is not present.
-- uses: raw_columns
WITH cells AS (
    SELECT 'dim_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_market', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_market)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'dim_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_sales_monthly', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_sales_monthly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fact_forecast_monthly', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_forecast_monthly)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'gross_price', * FROM (SELECT COLUMNS(*)::VARCHAR FROM gross_price)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'manufacturing_cost', * FROM (SELECT COLUMNS(*)::VARCHAR FROM manufacturing_cost)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'freight_cost', * FROM (SELECT COLUMNS(*)::VARCHAR FROM freight_cost)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'pre_invoice_deductions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pre_invoice_deductions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'post_invoice_deductions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM post_invoice_deductions)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM raw_columns LEFT JOIN (SELECT *, true AS present FROM cells) USING (table_name, column_name)
