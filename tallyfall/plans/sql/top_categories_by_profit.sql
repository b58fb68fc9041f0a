-- uses: profit_by_category
SELECT fiscal_year, (dense_rank() OVER (PARTITION BY fiscal_year ORDER BY net_profit_millions DESC))::INT AS rank,
       category, net_profit_millions
FROM profit_by_category
QUALIFY row_number() OVER (PARTITION BY fiscal_year ORDER BY net_profit_millions DESC, category) <= 3
