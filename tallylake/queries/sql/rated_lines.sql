-- The unified lines with the rules that look at one line at a time. Here and in the other files a
-- quotient is truncated to thousandths in integers, so that its halves are rounded exactly.
SELECT *,
       if(total_sales > 0, round((gross_profit * 10000000)::HUGEINT
             // nullif(total_sales * 100, 0)::HUGEINT / 10) / 100, 0) AS profit_margin_pct,
       if(total_cost > 0, round((gross_profit * 10000000)::HUGEINT
             // nullif(total_cost * 100, 0)::HUGEINT / 10) / 100, 0) AS markup_pct,
       CASE WHEN total_sales >= 5000 THEN 'High Value'
            WHEN total_sales >= 1000 THEN 'Medium Value'
            WHEN total_sales >= 100 THEN 'Low Value'
            ELSE 'Micro Transaction' END AS order_value_category,
       CASE WHEN profit_margin_pct >= 40 THEN 'Highly Profitable'
            WHEN profit_margin_pct >= 25 THEN 'Profitable'
            WHEN profit_margin_pct >= 10 THEN 'Moderately Profitable'
            WHEN profit_margin_pct > 0 THEN 'Low Profit'
            ELSE 'Unprofitable' END AS profitability_status,
       CASE WHEN list_price >= 1000 THEN 'Premium'
            WHEN list_price >= 100 THEN 'Mid-Range'
            ELSE 'Budget' END AS price_tier,
       coalesce(order_quantity >= 20, false) AS is_bulk_order,
       quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month_num,
       (dayofweek(order_date) + 1)::INT AS day_of_week,
       coalesce(day_of_week IN (1, 7), false) AS is_weekend,
       coalesce(['Winter', 'Spring', 'Summer'][month_num % 12 // 3 + 1], 'Fall') AS season
FROM "@sales_unified"
