SELECT sum(total_sales) AS total_revenue,
       sum(gross_profit) AS total_profit,
       avg(profit_margin_pct) AS avg_margin,
       count(DISTINCT [customer_key]) AS total_customers,
       count(*) AS total_orders,
       if(count(*) = 0, 0, sum(total_sales) / count(*)) AS avg_order_value,
       count(DISTINCT customer_key)
           FILTER (customer_segment IN ('At Risk', 'Hibernating', 'Lost Customers'))
           AS at_risk_customers,
       count(DISTINCT product_key) FILTER (performance_status = 'Slow Mover')
           AS slow_moving_products,
       count(*) FILTER (profitability_status = 'Unprofitable') AS unprofitable_orders,
       count(DISTINCT customer_key) FILTER (customer_segment = 'Champions') AS champions,
       count(DISTINCT product_key) FILTER (performance_status = 'Star Product') AS star_products,
       count(*) FILTER (high_value_transaction) AS high_value_transactions
FROM "@sales_enriched"
