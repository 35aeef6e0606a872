-- needs: product_totals
SELECT * FROM product_totals
ORDER BY total_revenue_inr DESC, product_name, category, source_company
LIMIT 15
