WITH candidates (product_key, reason) AS (
    SELECT product_key, 'slow' FROM "@product_classes" WHERE performance_status = 'Slow Mover'
    UNION
    SELECT productkey, 'unsold' FROM dimproducttable ANTI JOIN factsalestable USING (productkey))
SELECT product_key, reason, ifnull(sum(order_quantity), 0)::BIGINT AS units_sold,
       ifnull(sum(total_sales), 0) AS revenue, max(order_date) AS last_sale_date,
       (DATE '2008-12-31' - max(order_date))::INT AS days_since_last_sale
FROM candidates LEFT JOIN "@sales_unified" USING (product_key)
WHERE product_key IS NOT NULL
GROUP BY ALL
