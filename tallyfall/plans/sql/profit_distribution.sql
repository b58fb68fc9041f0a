-- uses: category_sums
WITH cells AS (
    SELECT category, unnest((SELECT list(DISTINCT fiscal_year) FROM category_sums)) AS fiscal_year
    FROM (SELECT DISTINCT category FROM dim_product WHERE category IS NOT NULL)
), shares AS (
    SELECT fiscal_year, category, coalesce(profit, 0) AS amount,
           100 * amount::DOUBLE / nullif(sum(profit) OVER (PARTITION BY fiscal_year), 0) AS share
    FROM cells LEFT JOIN category_sums USING (fiscal_year, category)
)
SELECT fiscal_year, (row_number() OVER (PARTITION BY fiscal_year ORDER BY amount, category))::INT AS slice_position,
       category, amount::DOUBLE / 1e6 AS net_profit_millions, share AS net_profit_percentage,
       share::DECIMAL(38, 11) < 3 AS is_small,
       CASE WHEN NOT is_small THEN round_even(share::DECIMAL(38, 11), 2)::DECIMAL(38, 2) || '%' END AS share_label
FROM shares
