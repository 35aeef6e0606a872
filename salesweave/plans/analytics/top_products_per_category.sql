-- needs: product_totals
SELECT row_number() OVER (PARTITION BY category
                          ORDER BY total_revenue_inr DESC, product_name, source_company) AS position, *
FROM product_totals
QUALIFY position <= 5
