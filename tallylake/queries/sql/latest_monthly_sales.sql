SELECT * FROM "@monthly_sales_summary"
ORDER BY order_year DESC NULLS LAST, month_num DESC NULLS LAST, product_category NULLS FIRST,
         order_month NULLS FIRST
LIMIT 10
