SELECT customer_key,
       count(order_number) AS total_orders,
       sum(total_sales) AS lifetime_value,
       sum(order_quantity)::BIGINT AS total_items_purchased,
       avg(total_sales) AS avg_order_value,
       max(order_date) AS last_purchase_date,
       min(order_date) AS first_purchase_date,
       (DATE '2008-12-31' - last_purchase_date)::INT AS days_since_last_purchase,
       (last_purchase_date - first_purchase_date)::INT AS customer_tenure_days
FROM "@sales_unified"
GROUP BY customer_key
