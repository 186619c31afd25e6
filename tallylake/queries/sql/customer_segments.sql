SELECT customer_key, rfm_score,
       CASE WHEN rfm_score >= 13 THEN 'Champions'
            WHEN rfm_score >= 10 THEN if(recency_score >= 4, 'Loyal Customers', 'At Risk')
            WHEN rfm_score >= 7 THEN if(monetary_score >= 4, 'Big Spenders', 'Potential Loyalists')
            WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
            WHEN recency_score <= 2 THEN if(frequency_score >= 3, 'Hibernating', 'Lost Customers')
            ELSE 'Occasional Buyers' END AS customer_segment
FROM "@rfm_scores"
