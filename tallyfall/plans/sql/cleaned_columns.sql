-- The columns of the eleven cleaned tables, in order.
SELECT * FROM (VALUES
    ('dim_customer', 'customer_code,customer,market,platform,channel'),
    ('dim_market', 'market,sub_zone,region'),
    ('dim_product', 'product_code,product,division,segment,category,variant'),
    ('fact_sales_monthly', 'date,fiscal_year,product_code,customer_code,sold_quantity,'
        || 'gross_sales,net_invoice_sales,net_sales,cost_of_goods,gross_margin_pct,net_profit'),
    ('fact_forecast_monthly', 'date,fiscal_year,product_code,customer_code,forecast_quantity'),
    ('gross_price', 'product_code,fiscal_year,gross_price'),
    ('manufacturing_cost', 'product_code,cost_year,manufacturing_cost'),
    ('freight_cost', 'market,fiscal_year,freight_pct,other_cost_pct'),
    ('pre_invoice_deductions', 'customer_code,fiscal_year,pre_invoice_discount_pct'),
    ('post_invoice_deductions_18_20', 'date,fiscal_year,customer_code,product_code,discounts_pct,other_deductions_pct'),
    ('post_invoice_deductions_21_22', 'date,fiscal_year,customer_code,product_code,discounts_pct,other_deductions_pct')
) AS cleaned (table_name, column_list)
