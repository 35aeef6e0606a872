-- needs: top_products
SELECT row_number() OVER (ORDER BY total_revenue_inr DESC, product_name, source_company) AS position, *
FROM top_products
WHERE category = 'Snacks'
QUALIFY position <= 5
