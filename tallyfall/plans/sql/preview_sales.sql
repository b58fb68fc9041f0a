SELECT (row_number() OVER (ORDER BY date, product_code, customer_code, sold_quantity))::INT AS row_position,
       date, product_code, customer_code, sold_quantity
FROM fact_sales_monthly
QUALIFY row_position <= 10
