-- needs: unified_sales
SELECT * FROM unified_sales WHERE category = 'Snacks'
