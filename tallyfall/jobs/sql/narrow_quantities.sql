-- uses: normalize_facts
SELECT 'fact_' || fact || '_monthly' AS table_name, fiscal_year,
       count(*) FILTER (fits) AS stored_rows, coalesce(sum(quantity) FILTER (fits), 0)::BIGINT AS stored_quantity,
       count(*) FILTER (NOT fits) AS rejected_rows,
       coalesce(sum(quantity) FILTER (NOT fits), 0)::BIGINT AS rejected_quantity
FROM (SELECT *, coalesce(quantity BETWEEN -32768 AND 32767, true) AS fits FROM normalize_facts)
GROUP BY ALL
