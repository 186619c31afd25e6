SELECT * FROM "@regional_performance_summary"
ORDER BY regional_revenue DESC NULLS LAST, country NULLS FIRST, region NULLS FIRST,
         city NULLS FIRST, product_category NULLS FIRST
LIMIT 10
