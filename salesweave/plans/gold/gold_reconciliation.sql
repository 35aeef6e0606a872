-- needs: build_gold, product_totals
WITH left_out (table_name, revenue) AS (
    SELECT 'category_performance', line_total_inr FROM kept_rows WHERE category IS NULL
    UNION ALL
    SELECT 'payment_mode_summary', line_total_inr FROM kept_rows WHERE payment_mode IS NULL
    UNION ALL
    SELECT 'top_products', line_total_inr FROM kept_rows WHERE category IS NULL OR product_name IS NULL
), below_cut AS (
    SELECT 'top_products' AS table_name, total_revenue_inr AS revenue
    FROM product_totals ORDER BY revenue DESC OFFSET 15
), accounts AS (
    SELECT table_name, total_revenue_inr AS gold_revenue_inr,
           (SELECT count(*) FROM left_out l WHERE l.table_name = g.table_name) AS null_key_rows,
           (SELECT coalesce(sum(revenue), 0) FROM left_out l WHERE l.table_name = g.table_name
           )::DECIMAL(28, 2) AS null_key_revenue_inr,
           (SELECT coalesce(sum(revenue), 0) FROM below_cut b WHERE b.table_name = g.table_name
           )::DECIMAL(28, 2) AS below_cut_revenue_inr,
           (SELECT coalesce(sum(line_total_inr), 0) FROM kept_rows
           )::DECIMAL(28, 2) AS silver_revenue_inr
    FROM build_gold g
)
SELECT *, gold_revenue_inr + null_key_revenue_inr + below_cut_revenue_inr = silver_revenue_inr
              AS balanced
FROM accounts
