-- uses: slim_sales, slim_forecasts, coded_post_invoice
WITH entries AS (
    SELECT customer_code, date, 'sale' AS kind, NULL::DECIMAL(38, 10) AS deducted FROM slim_sales
    UNION ALL
    SELECT customer_code, date, 'forecast', NULL FROM slim_forecasts
    UNION ALL
    SELECT customer_code, date, 'deduction', NULL FROM coded_post_invoice
    UNION ALL
    SELECT customer_code, date, CASE WHEN d.date IS NULL THEN 'unmatched' ELSE 'pair' END,
           sold_quantity * (discounts_pct + other_deductions_pct)::DECIMAL(25, 10)
    FROM slim_sales LEFT JOIN coded_post_invoice AS d USING (customer_code, product_code, date)
)
SELECT customer_code, year(date + INTERVAL 4 MONTH)::INT AS fiscal_year,
       count(*) FILTER (kind = 'sale') AS sales_rows, count(*) FILTER (kind = 'forecast') AS forecast_rows,
       count(*) FILTER (kind = 'deduction') AS deduction_rows, count(*) FILTER (kind = 'pair') AS matched_pairs,
       count(*) FILTER (kind = 'unmatched') AS unmatched_sales,
       coalesce(sum(deducted), 0)::DECIMAL(38, 10) AS deducted_units
FROM entries WHERE customer_code IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
