SELECT order_number, order_date_key, customer_key, product_key, order_date, quarter, month_num,
       day_of_week, is_weekend, season
FROM "@rated_lines"
