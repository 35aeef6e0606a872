-- needs: monthly_revenue
WITH months AS (
    SELECT month, (month || '-01')::DATE AS start, total_revenue_inr,
           (total_revenue_inr * 100)::HUGEINT AS paise
    FROM monthly_revenue WHERE month <> 'NaT'
)
SELECT m.month, m.total_revenue_inr,
       (round_even((m.paise - p.paise) * 1000 / p.paise, 0)::BIGINT * 0.1)::DECIMAL(18, 1)
           AS mom_growth_pct,
       (round_even((m.paise - y.paise) * 1000 / y.paise, 0)::BIGINT * 0.1)::DECIMAL(18, 1)
           AS yoy_growth_pct,
       (sum(m.total_revenue_inr) OVER (PARTITION BY year(m.start) ORDER BY m.start))::DECIMAL(28, 2)
           AS ytd_revenue_inr
FROM months m
LEFT JOIN months p ON p.start = m.start - INTERVAL 1 MONTH AND p.paise > 0
LEFT JOIN months y ON y.start = m.start - INTERVAL 1 YEAR AND y.paise > 0
