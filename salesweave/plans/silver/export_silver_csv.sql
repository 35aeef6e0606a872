-- needs: unified_sales
SELECT row_number() OVER (ORDER BY s.order_date NULLS LAST, s.order_id NULLS LAST) AS position,
       s.* REPLACE (nullif(order_id, '') AS order_id, nullif(product_name, '') AS product_name,
                    nullif(category, '') AS category, nullif(payment_mode, '') AS payment_mode)
FROM unified_sales s
