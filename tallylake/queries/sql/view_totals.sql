SELECT 'vw_product_performance' AS view_name, count(*) AS row_count, sum(total_revenue) AS revenue
FROM "@vw_product_performance"
UNION ALL
SELECT 'vw_customer_behavior', count(*), sum(total_revenue) FROM "@vw_customer_behavior"
UNION ALL
SELECT 'vw_daily_analytics', count(*), sum(daily_revenue) FROM "@vw_daily_analytics"
UNION ALL
SELECT 'vw_region_analytics', count(*), sum(total_revenue) FROM "@vw_region_analytics"
UNION ALL
SELECT 'vw_customer_product_breakdown', count(*), sum(total_revenue)
FROM "@vw_customer_product_breakdown"
