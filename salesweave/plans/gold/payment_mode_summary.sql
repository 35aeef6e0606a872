-- needs: kept_rows
WITH modes AS (
    SELECT payment_mode, count(order_id) AS total_orders,
           coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
    FROM kept_rows
    WHERE payment_mode IS NOT NULL
    GROUP BY payment_mode
)
SELECT *, (round_even((total_revenue_inr * 100000)::HUGEINT
                      / nullif(sum(total_revenue_inr) OVER () * 100, 0)::HUGEINT, 0)::BIGINT
           * 0.1)::DECIMAL(18, 1) AS pct_of_total_revenue
FROM modes
