-- needs: report_overview
SELECT total_orders, total_revenue_inr, first_order_date, last_order_date FROM report_overview
