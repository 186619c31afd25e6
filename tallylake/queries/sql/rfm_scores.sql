SELECT customer_key,
       CASE WHEN days_since_last_purchase <= 30 THEN 5 WHEN days_since_last_purchase <= 90 THEN 4
            WHEN days_since_last_purchase <= 180 THEN 3 WHEN days_since_last_purchase <= 365 THEN 2
            ELSE 1 END AS recency_score,
       CASE WHEN total_orders >= 20 THEN 5 WHEN total_orders >= 10 THEN 4
            WHEN total_orders >= 5 THEN 3 WHEN total_orders >= 2 THEN 2
            ELSE 1 END AS frequency_score,
       CASE WHEN lifetime_value >= 10000 THEN 5 WHEN lifetime_value >= 5000 THEN 4
            WHEN lifetime_value >= 1000 THEN 3 WHEN lifetime_value >= 100 THEN 2
            ELSE 1 END AS monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_score
FROM "@customer_metrics"
