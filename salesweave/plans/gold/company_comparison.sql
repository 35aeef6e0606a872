-- needs: kept_rows
SELECT source_company, count(order_id) AS total_orders, sum(quantity)::BIGINT AS total_units_sold,
       coalesce(sum(line_total_inr), 0)::DECIMAL(28, 2) AS total_revenue_inr,
       (round_even((total_revenue_inr * 100)::HUGEINT / nullif(total_orders, 0), 0)::BIGINT
        * 0.01)::DECIMAL(18, 2) AS avg_order_value_inr
FROM kept_rows
GROUP BY source_company
