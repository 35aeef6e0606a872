-- needs: monthly_revenue
SELECT * FROM monthly_revenue WHERE month = '2023-06'
