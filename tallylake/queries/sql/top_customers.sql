SELECT * FROM "@customer_summary"
ORDER BY lifetime_revenue DESC NULLS LAST, customer_key NULLS FIRST, customer_name NULLS FIRST,
         customer_gender NULLS FIRST, customer_marital_status NULLS FIRST
LIMIT 10
