WITH lines AS (
    SELECT customer_key, order_date, total_sales,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE
               AS cohort_month
    FROM "@sales_unified"
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct,
       ifnull(sum(total_sales), 0) AS revenue
FROM lines JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
