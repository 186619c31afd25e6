WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM "@products_bought_together"
    WHERE shared_orders * 20 >= orders_a AND shared_orders * 20 >= orders_b),
reaches (product_key, reached) AS (
    SELECT DISTINCT productkey, productkey FROM factsalestable WHERE productkey IS NOT NULL
    UNION
    SELECT product_key, other FROM reaches JOIN links ON one = reached)
SELECT product_key, min(reached) AS family_key, count(*) AS family_size
FROM reaches
GROUP BY product_key
