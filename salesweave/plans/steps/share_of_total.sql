-- needs: region_performance
SELECT region, total_revenue_inr,
       (round_even((total_revenue_inr * 100000)::HUGEINT
                   / nullif(sum(total_revenue_inr) OVER () * 100, 0)::HUGEINT, 0)::BIGINT
        * 0.1)::DECIMAL(18, 1) AS pct_of_total_revenue
FROM region_performance
