WITH categories AS (
    SELECT product_category, sum(total_sales) AS category_revenue,
           sum(gross_profit) AS category_profit, avg(profit_margin_pct) AS avg_margin_pct,
           sum(order_quantity)::BIGINT AS units_sold, sum(category_revenue) OVER () AS whole
    FROM "@sales_enriched"
    GROUP BY product_category)
SELECT * EXCLUDE (whole),
       round((category_revenue * 10000000)::HUGEINT
             // nullif(whole * 100, 0)::HUGEINT / 10) / 100 AS revenue_pct
FROM categories
