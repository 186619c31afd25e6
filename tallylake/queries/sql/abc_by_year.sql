WITH yearly AS (
    SELECT order_year, product_key, ifnull(sum(total_sales), 0) AS revenue
    FROM "@sales_unified"
    WHERE product_key IS NOT NULL AND order_year IS NOT NULL
    GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS revenue_rank, sum(revenue) OVER by_revenue AS so_far,
           sum(revenue) OVER (PARTITION BY order_year) AS whole
    FROM yearly
    WINDOW by_revenue AS (PARTITION BY order_year ORDER BY revenue DESC, product_key)),
classes AS (
    SELECT * EXCLUDE (so_far, whole),
       round((so_far * 10000000)::HUGEINT
             // nullif(whole * 100, 0)::HUGEINT / 10) / 100 AS cumulative_revenue_pct,
       CASE WHEN cumulative_revenue_pct <= 80 THEN 'A - High Value'
            WHEN cumulative_revenue_pct <= 95 THEN 'B - Medium Value'
            ELSE 'C - Low Value' END AS abc_classification
    FROM ranked)
SELECT later.*, earlier.abc_classification AS previous_classification
FROM classes later
LEFT JOIN classes earlier
    ON earlier.product_key = later.product_key AND earlier.order_year = later.order_year - 1
