WITH products AS (
    SELECT country, region, product_key, ifnull(sum(total_sales), 0) AS revenue
    FROM "@sales_unified" WHERE product_key IS NOT NULL GROUP BY ALL)
SELECT country, region,
       (row_number() OVER (PARTITION BY country, region ORDER BY revenue DESC, product_key))::INT
           AS product_rank,
       product_key, revenue,
       100 * revenue / nullif(sum(revenue) OVER (PARTITION BY country, region), 0)
           AS region_share_pct
FROM products
QUALIFY product_rank <= 5
