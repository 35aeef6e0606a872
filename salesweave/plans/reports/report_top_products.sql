-- needs: top_products
SELECT row_number() OVER (ORDER BY total_revenue_inr DESC, product_name, category, source_company)
           AS position, *
FROM top_products
QUALIFY position <= 5
