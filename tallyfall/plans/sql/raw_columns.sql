-- The name, place and type of every column of the ten raw tables.
WITH described AS (
    SELECT 'dim_customer' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE dim_customer)
    UNION ALL SELECT 'dim_market', row_number() OVER (), * FROM (DESCRIBE dim_market)
    UNION ALL SELECT 'dim_product', row_number() OVER (), * FROM (DESCRIBE dim_product)
    UNION ALL SELECT 'fact_sales_monthly', row_number() OVER (), * FROM (DESCRIBE fact_sales_monthly)
    UNION ALL SELECT 'fact_forecast_monthly', row_number() OVER (), * FROM (DESCRIBE fact_forecast_monthly)
    UNION ALL SELECT 'gross_price', row_number() OVER (), * FROM (DESCRIBE gross_price)
    UNION ALL SELECT 'manufacturing_cost', row_number() OVER (), * FROM (DESCRIBE manufacturing_cost)
    UNION ALL SELECT 'freight_cost', row_number() OVER (), * FROM (DESCRIBE freight_cost)
    UNION ALL SELECT 'pre_invoice_deductions', row_number() OVER (), * FROM (DESCRIBE pre_invoice_deductions)
    UNION ALL SELECT 'post_invoice_deductions', row_number() OVER (), * FROM (DESCRIBE post_invoice_deductions)
)
SELECT table_name, column_name, place::INT AS column_position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM described
