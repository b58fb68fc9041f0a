-- uses: rounded_category_years
SELECT fiscal_year, category, millions AS net_profit_millions FROM rounded_category_years WHERE measure = 'net_profit'
