WITH ranked AS (
    SELECT *, row_number() OVER by_revenue AS revenue_rank,
           sum(total_revenue) OVER by_revenue AS cumulative_revenue,
           sum(total_revenue) OVER () AS whole
    FROM "@product_metrics"
    WINDOW by_revenue AS (
        ORDER BY total_revenue DESC NULLS LAST, product_key NULLS FIRST, product_name NULLS FIRST,
                 product_category NULLS FIRST, product_subcategory NULLS FIRST))
SELECT * EXCLUDE (whole),
       round((total_revenue * 10000000)::HUGEINT
             // nullif(whole * 100, 0)::HUGEINT / 10) / 100 AS revenue_contribution_pct,
       round((cumulative_revenue * 10000000)::HUGEINT
             // nullif(whole * 100, 0)::HUGEINT / 10) / 100 AS cumulative_revenue_pct,
       CASE WHEN cumulative_revenue_pct <= 80 THEN 'A - High Value'
            WHEN cumulative_revenue_pct <= 95 THEN 'B - Medium Value'
            ELSE 'C - Low Value' END AS abc_classification,
       CASE WHEN abc_classification[1] = 'A'
                THEN if(avg_profit_margin_pct >= 30, 'Star Product', 'High Volume')
            WHEN abc_classification[1] = 'C' AND units_sold < 100 THEN 'Slow Mover'
            WHEN avg_profit_margin_pct < 10 THEN 'Low Margin'
            ELSE 'Standard' END AS performance_status
FROM ranked
