-- Even steps sweep the fiscal years and odd steps the calendar months.
-- uses: product_demand_series
WITH RECURSIVE polished (step, product_code, month_start, units, year_level, month_effect, remainder) AS (
    (SELECT 0, product_code, month_start, units, 0::DOUBLE, 0::DOUBLE, units::DOUBLE
     FROM product_demand_series QUALIFY count(*) OVER (PARTITION BY product_code) >= 24)
    UNION ALL
    SELECT step + 1, product_code, month_start, units,
           year_level + swept * (1 - step % 2), month_effect + swept * (step % 2), remainder - swept
    FROM (SELECT *, median(remainder) OVER (
                        PARTITION BY product_code,
                                     CASE step % 2 WHEN 0 THEN year(month_start + INTERVAL 4 MONTH)
                                          ELSE month(month_start) END
                    ) AS swept
          FROM polished WHERE step < 10)
)
SELECT * EXCLUDE step FROM polished WHERE step = 10
