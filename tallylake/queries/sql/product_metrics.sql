SELECT product_key, product_name, product_category, product_subcategory,
       sum(total_sales) AS total_revenue,
       sum(gross_profit) AS total_profit,
       sum(order_quantity)::BIGINT AS units_sold,
       count(order_number) AS number_of_orders,
       avg(profit_margin_pct::DECIMAL(38, 2)) AS avg_profit_margin_pct
FROM "@rated_lines"
GROUP BY ALL
