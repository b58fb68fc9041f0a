-- uses: monthly_keys
SELECT table_name, date, month(date)::INT AS month_number,
       CASE WHEN month(date) >= 9 THEN (date + INTERVAL 4 MONTH)::DATE ELSE date END AS fiscal_date,
       year(fiscal_date)::INT AS fiscal_year
FROM (SELECT DISTINCT table_name, date FROM monthly_keys)
