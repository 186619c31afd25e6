SELECT city, region, country, sum(total_sales) AS city_revenue, count(order_number) AS order_count
FROM "@sales_enriched"
GROUP BY ALL
ORDER BY city_revenue DESC NULLS LAST, city NULLS FIRST, region NULLS FIRST, country NULLS FIRST
LIMIT 10
