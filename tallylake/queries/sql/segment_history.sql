SELECT as_of, customer_segment, count(*) AS customer_count,
       coalesce(sum(lifetime_value), 0) AS segment_value
FROM "@month_end_segments"
GROUP BY ALL
