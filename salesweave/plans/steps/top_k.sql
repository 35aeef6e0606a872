-- needs: unified_sales
SELECT row_number() OVER (ORDER BY line_total_inr DESC NULLS LAST, order_id NULLS LAST)
           AS position, *
FROM unified_sales
QUALIFY position <= 15
