-- uses: category_margins
SELECT list_position(['Studio Notebook', 'Rugged Notebook', 'Tower Workstation', 'Travel Notebook', 'Compute Modules'],
                     category) AS list_position,
       category, fiscal_year, manufacturing_cost_millions, COLUMNS('margin_pct$'),
       CASE WHEN manufacturing_cost_millions::DECIMAL(38, 14) > 0.01
            THEN round_even(manufacturing_cost_millions::DECIMAL(38, 14), 2)::DECIMAL(38, 2)::VARCHAR END AS cost_label
FROM category_margins
WHERE list_position IS NOT NULL
