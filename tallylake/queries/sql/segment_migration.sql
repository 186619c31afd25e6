WITH spent AS (
    SELECT customer_key, sum(total_sales) AS revenue
    FROM "@sales_unified" WHERE year(order_date) = 2008 GROUP BY ALL)
SELECT earlier.customer_segment AS from_segment, later.customer_segment AS to_segment,
       count(*) AS customer_count, coalesce(sum(revenue), 0) AS period_revenue
FROM (FROM "@month_end_segments" WHERE as_of = DATE '2008-12-31') later
LEFT JOIN (FROM "@month_end_segments" WHERE as_of = DATE '2007-12-31') earlier USING (customer_key)
LEFT JOIN spent USING (customer_key)
GROUP BY ALL
