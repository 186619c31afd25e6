SELECT customer_segment, abc_classification, count(*) AS line_count,
       count(DISTINCT customer_key) AS customer_count,
       count(DISTINCT product_key) AS product_count,
       ifnull(sum(total_sales), 0) AS revenue,
       ifnull(sum(gross_profit), 0) AS profit,
       count(*) FILTER (needs_attention) AS attention_lines,
       count(*) FILTER (high_value_transaction) AS high_value_lines
FROM "@sales_enriched"
GROUP BY ALL
