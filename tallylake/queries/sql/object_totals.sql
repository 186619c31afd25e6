SELECT object_name, customer_segment, abc_classification, count(*) AS row_count,
       sum(amount)::DECIMAL(38, 2) AS revenue
FROM (
    SELECT 'fact_sales_unified', NULL, NULL, total_sales
    FROM "@sales_unified"
    UNION ALL
    SELECT 'fact_sales_enriched', customer_segment, abc_classification, total_sales
    FROM "@sales_enriched"
    UNION ALL
    SELECT 'customer_summary', customer_segment, NULL, lifetime_revenue
    FROM "@customer_summary"
    UNION ALL
    SELECT 'product_performance_summary', NULL, abc_classification, total_revenue
    FROM "@product_performance_summary"
    UNION ALL
    SELECT 'monthly_sales_summary', NULL, NULL, monthly_revenue
    FROM "@monthly_sales_summary"
    UNION ALL
    SELECT 'regional_performance_summary', NULL, NULL, regional_revenue
    FROM "@regional_performance_summary"
    UNION ALL
    SELECT 'vw_product_performance', NULL, abc_classification, total_revenue
    FROM "@vw_product_performance"
    UNION ALL
    SELECT 'vw_customer_behavior', customer_segment, NULL, total_revenue
    FROM "@vw_customer_behavior"
    UNION ALL
    SELECT 'vw_daily_analytics', NULL, NULL, daily_revenue
    FROM "@vw_daily_analytics"
    UNION ALL
    SELECT 'vw_region_analytics', NULL, NULL, total_revenue
    FROM "@vw_region_analytics"
    UNION ALL
    SELECT 'vw_customer_product_breakdown', customer_segment, NULL, total_revenue
    FROM "@vw_customer_product_breakdown"
) objects (object_name, customer_segment, abc_classification, amount)
GROUP BY ALL
