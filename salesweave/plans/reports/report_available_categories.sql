-- needs: top_products
SELECT row_number() OVER (ORDER BY category) AS position, category FROM top_products GROUP BY category
