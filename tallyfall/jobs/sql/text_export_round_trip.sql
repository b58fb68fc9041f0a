SELECT * FROM fact_sales_monthly
