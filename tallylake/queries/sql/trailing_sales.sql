WITH days AS (
    SELECT DISTINCT fulldatealternatekey AS report_date FROM dimdatetable
    WHERE fulldatealternatekey IS NOT NULL)
SELECT report_date,
       ifnull(sum(total_sales) FILTER (order_date = report_date), 0) AS daily_revenue,
       ifnull(sum(total_sales), 0) AS trailing_revenue,
       count(DISTINCT customer_key) AS active_customers
FROM days LEFT JOIN "@sales_unified" ON order_date BETWEEN report_date - 29 AND report_date
GROUP BY report_date
