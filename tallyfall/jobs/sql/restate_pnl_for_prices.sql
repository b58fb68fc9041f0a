-- uses: costed_sales, exact_waterfall
WITH winners AS (
    SELECT product_code, fiscal_year, revision_id, r.gross_price AS new_price
    FROM price_revisions AS r
    WHERE product_code IS NOT NULL AND fiscal_year IS NOT NULL AND r.gross_price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_code, fiscal_year ORDER BY revised_at DESC, revision_id DESC) = 1
), booked AS (
    SELECT product_code, fiscal_year, sum(gross_sales) AS booked_gross, sum(net_profit) AS booked_profit
    FROM exact_waterfall GROUP BY ALL
), restated AS (
    SELECT w.*, sold_quantity * new_price::DECIMAL(38, 10) AS gross,
           gross * (1 - pre_invoice_discount_pct - discounts_pct - other_deductions_pct - freight_pct - other_cost_pct)
               - sold_quantity * s.manufacturing_cost::DECIMAL(38, 10) AS profit
    FROM costed_sales AS s JOIN winners AS w USING (product_code, fiscal_year)
)
SELECT product_code, fiscal_year, revision_id, new_price,
       coalesce(booked_gross, 0)::DOUBLE AS gross_sales_before, coalesce(sum(gross), 0)::DOUBLE AS gross_sales_after,
       coalesce(booked_profit, 0)::DOUBLE AS net_profit_before, coalesce(sum(profit), 0)::DOUBLE AS net_profit_after
FROM restated JOIN booked USING (product_code, fiscal_year)
GROUP BY ALL
