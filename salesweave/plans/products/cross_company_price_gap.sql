-- needs: standard_names
WITH achieved AS (
    SELECT source_company, base_name, pack_size, pack_unit, sum(quantity)::BIGINT AS units,
           (round_even((sum(line_total_inr) * 100)::HUGEINT / units, 0)::BIGINT * 0.01)::DECIMAL(18, 2)
               AS price
    FROM kept_rows
    JOIN standard_names USING (product_name)
    WHERE quantity > 0 AND unit_price_inr > 0
    GROUP BY source_company, base_name, pack_size, pack_unit
)
SELECT a.base_name, a.pack_size, a.pack_unit, a.units AS company_a_units, b.units AS company_b_units,
       a.price AS company_a_price_inr, b.price AS company_b_price_inr,
       (b.price - a.price)::DECIMAL(18, 2) AS price_gap_inr
FROM achieved a
JOIN achieved b
  ON a.base_name = b.base_name AND a.pack_size IS NOT DISTINCT FROM b.pack_size
 AND a.pack_unit IS NOT DISTINCT FROM b.pack_unit
WHERE a.source_company = 'Company A' AND b.source_company = 'Company B'
