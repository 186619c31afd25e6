WITH favourites AS (
    SELECT customer_key, product_category AS top_category
    FROM "@sales_unified"
    WHERE product_category IS NOT NULL
    GROUP BY customer_key, product_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY ifnull(sum(total_sales), 0) DESC, product_category) = 1)
SELECT customer_key, customer_segment, lifetime_value, days_since_last_purchase, top_category,
       row_number() OVER (
           PARTITION BY customer_segment ORDER BY lifetime_value DESC NULLS LAST, customer_key
       ) AS priority
FROM "@customer_segments"
JOIN "@customer_metrics" USING (customer_key)
LEFT JOIN favourites USING (customer_key)
WHERE customer_segment IN ('At Risk', 'Hibernating', 'Lost Customers')
