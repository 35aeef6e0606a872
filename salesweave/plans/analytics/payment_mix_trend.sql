-- needs: kept_rows
WITH modes AS (
    SELECT month, region, payment_mode, count(order_id) AS total_orders,
           coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr
    FROM kept_rows
    WHERE order_date IS NOT NULL AND payment_mode IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, (round_even(
        (total_revenue_inr * 100000)::HUGEINT
        / nullif(sum(total_revenue_inr) OVER (PARTITION BY month, region) * 100, 0)::HUGEINT, 0
    )::BIGINT * 0.1)::DECIMAL(18, 1) AS share_pct
    FROM modes
)
SELECT s.*, (s.share_pct - p.share_pct)::DECIMAL(18, 1) AS share_change
FROM shares s
LEFT JOIN shares p
  ON p.region = s.region AND p.payment_mode = s.payment_mode
 AND p.month = strftime((s.month || '-01')::DATE - 1, '%Y-%m')
