-- Every customer measured afresh at each month end, from the lines up to that day.
WITH month_ends AS (
    SELECT last_day(DATE '2005-01-01' + to_months(n::INT)) AS as_of FROM range(48) months(n)),
measured AS (
    SELECT as_of, customer_key, count(order_number) AS total_orders,
           sum(total_sales) AS lifetime_value, as_of - max(order_date) AS days_since_last_purchase
    FROM "@sales_unified" JOIN month_ends ON order_date <= as_of
    WHERE customer_key IS NOT NULL
    GROUP BY as_of, customer_key)
SELECT as_of, customer_key, lifetime_value,
       CASE WHEN days_since_last_purchase <= 30 THEN 5 WHEN days_since_last_purchase <= 90 THEN 4
            WHEN days_since_last_purchase <= 180 THEN 3 WHEN days_since_last_purchase <= 365 THEN 2
            ELSE 1 END AS recency_score,
       CASE WHEN total_orders >= 20 THEN 5 WHEN total_orders >= 10 THEN 4
            WHEN total_orders >= 5 THEN 3 WHEN total_orders >= 2 THEN 2
            ELSE 1 END AS frequency_score,
       CASE WHEN lifetime_value >= 10000 THEN 5 WHEN lifetime_value >= 5000 THEN 4
            WHEN lifetime_value >= 1000 THEN 3 WHEN lifetime_value >= 100 THEN 2
            ELSE 1 END AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'Champions'
            WHEN rfm_score >= 10 THEN if(recency_score >= 4, 'Loyal Customers', 'At Risk')
            WHEN rfm_score >= 7 THEN if(monetary_score >= 4, 'Big Spenders', 'Potential Loyalists')
            WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
            WHEN recency_score <= 2 THEN if(frequency_score >= 3, 'Hibernating', 'Lost Customers')
            ELSE 'Occasional Buyers' END AS customer_segment
FROM measured
