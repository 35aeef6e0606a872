-- needs: unified_sales
WITH votes AS (
    SELECT source_company, product_name, category AS usual_category, count(*) AS agreeing,
           sum(count(*)) OVER (PARTITION BY source_company, product_name) AS orders
    FROM unified_sales
    GROUP BY source_company, product_name, category
)
SELECT order_id, source_company, product_name, line_total_inr, category, usual_category
FROM unified_sales JOIN votes USING (source_company, product_name)
WHERE orders >= 5 AND agreeing * 100 >= orders * 80 AND usual_category NOT IN ('', 'Unmapped')
  AND category IS DISTINCT FROM usual_category
