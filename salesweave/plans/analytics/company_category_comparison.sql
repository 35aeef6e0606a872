-- needs: kept_rows
SELECT category, region,
       count(order_id) FILTER (source_company = 'Company A') AS company_a_orders,
       count(order_id) FILTER (source_company = 'Company B') AS company_b_orders,
       coalesce(sum(line_total_inr) FILTER (source_company = 'Company A'), 0)::DECIMAL(28, 2)
           AS company_a_revenue_inr,
       coalesce(sum(line_total_inr) FILTER (source_company = 'Company B'), 0)::DECIMAL(28, 2)
           AS company_b_revenue_inr,
       (round_even((company_b_revenue_inr * 100000)::HUGEINT
                   / nullif(sum(line_total_inr) * 100, 0)::HUGEINT, 0)::BIGINT
        * 0.1)::DECIMAL(18, 1) AS company_b_share_pct
FROM kept_rows
WHERE category IS NOT NULL
GROUP BY category, region
