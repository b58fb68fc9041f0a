-- uses: priced_product_years
WITH paired AS (
    SELECT * FROM priced_product_years
    FULL JOIN (SELECT product_code, fiscal_year + 1 AS fiscal_year, p AS p0, q AS q0 FROM priced_product_years)
         USING (product_code, fiscal_year)
)
SELECT category, fiscal_year, (sum(p * q) - sum(p0 * q0))::DOUBLE AS revenue_change,
       coalesce(sum((p - p0) * q), 0)::DOUBLE AS price_effect, coalesce(sum((q - q0) * p0), 0)::DOUBLE AS volume_effect,
       coalesce(sum(p * q) FILTER (p0 IS NULL), 0)::DOUBLE AS new_effect,
       coalesce(sum(-p0 * q0) FILTER (p IS NULL), 0)::DOUBLE AS dropped_effect
FROM paired
JOIN (SELECT DISTINCT product_code, category FROM dim_product WHERE category IS NOT NULL) USING (product_code)
GROUP BY category, fiscal_year
HAVING count(p) > 0 AND count(p0) > 0
