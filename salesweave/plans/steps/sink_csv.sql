-- needs: product_totals
SELECT * REPLACE (nullif(product_name, '') AS product_name, nullif(category, '') AS category)
FROM product_totals
