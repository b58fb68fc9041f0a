-- uses: listed_sales
SELECT s.* EXCLUDE gross, gross::DOUBLE AS gross_sales,
       (sold_quantity * m.manufacturing_cost::DECIMAL(38, 10) + gross * (freight_pct + other_cost_pct))::DOUBLE
           AS cost_of_goods
FROM listed_sales AS s
LEFT JOIN manufacturing_cost AS m ON m.product_code = s.product_code AND m.cost_year = s.fiscal_year
LEFT JOIN dim_customer USING (customer_code)
LEFT JOIN freight_cost USING (market, fiscal_year)
