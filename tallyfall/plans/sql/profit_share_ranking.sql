-- uses: category_sums
WITH shares AS (
    SELECT *, sum(profit) OVER () AS whole, 100 * profit::DOUBLE / nullif(whole, 0) AS share
    FROM category_sums WHERE fiscal_year = 2021
)
SELECT fiscal_year, (row_number() OVER (ORDER BY share DESC, category))::INT AS share_position, category,
       profit::DOUBLE / 1e6 AS net_profit_millions, whole::DOUBLE / 1e6 AS total_net_profit_millions,
       share AS net_profit_percentage
FROM shares
