WITH segments AS (
    SELECT customer_segment, count(DISTINCT customer_key) AS customer_count,
           sum(total_sales) AS segment_revenue, avg(lifetime_value) AS avg_lifetime_value,
           avg(rfm_score) AS avg_rfm_score, sum(segment_revenue) OVER () AS whole
    FROM "@sales_enriched"
    GROUP BY customer_segment)
SELECT * EXCLUDE (whole),
       round((segment_revenue * 10000000)::HUGEINT
             // nullif(whole * 100, 0)::HUGEINT / 10) / 100 AS revenue_pct
FROM segments
