-- uses: slim_sales
SELECT s.*, revision.revision_id, coalesce(revision.price, listed.price) AS known_price,
       (sold_quantity * known_price::DECIMAL(38, 10))::DOUBLE AS gross_sales
FROM slim_sales AS s
LEFT JOIN LATERAL (
    SELECT revision_id, r.gross_price AS price
    FROM price_revisions AS r
    WHERE r.product_code = s.product_code AND r.fiscal_year = s.fiscal_year AND r.gross_price IS NOT NULL
      AND epoch_us(r.revised_at) < epoch_us((last_day(s.date) + 1)::TIMESTAMP)
    ORDER BY revised_at DESC, revision_id DESC
    LIMIT 1
) AS revision ON true
LEFT JOIN (SELECT product_code, fiscal_year, min(t.gross_price) AS price FROM gross_price AS t GROUP BY ALL) AS listed
       ON listed.product_code = s.product_code AND listed.fiscal_year = s.fiscal_year
