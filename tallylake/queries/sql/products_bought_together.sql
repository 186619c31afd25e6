WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM "@basket_items")
SELECT *, shared_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS shared_orders,
           a.baskets AS orders_a, b.baskets AS orders_b
    FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
    GROUP BY ALL)
WHERE shared_orders >= 3
