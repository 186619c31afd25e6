SELECT * REPLACE (coalesce(gender, 'Unknown') AS gender) FROM "@kept_sales_lines"
