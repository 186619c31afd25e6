WITH yearly AS (
    SELECT product_category, product_key, order_year, (sum(total_sales) * 100)::HUGEINT AS cents,
           sum(order_quantity) AS units
    FROM "@sales_unified" WHERE order_year NOT NULL AND total_sales NOT NULL GROUP BY ALL),
effects AS (
    SELECT n.product_category, n.order_year, n.cents, o.cents AS old_cents,
           (n.units - o.units) * o.cents AS top,
           if(n.units > 0 AND o.units > 0, sign(top) * ((2 * abs(top) + o.units) // (2 * o.units)),
              n.cents - o.cents) AS volume
    FROM yearly n LEFT JOIN yearly o
        ON o.order_year = n.order_year - 1 AND o.product_key IS NOT DISTINCT FROM n.product_key
        AND o.product_category IS NOT DISTINCT FROM n.product_category),
totals AS (
    SELECT product_category, order_year, sum(cents) AS cents, sum(volume) AS volume,
           sum(cents - old_cents - volume) AS price, sum(cents) FILTER (old_cents IS NULL) AS added,
           ifnull(sum(old_cents), 0) AS continued
    FROM effects GROUP BY ALL),
in_cents AS (
    SELECT n.product_category, n.order_year, n.cents AS revenue, o.cents AS previous_revenue,
           n.volume AS volume_effect, n.price AS price_effect, n.added AS added_effect,
           n.continued - o.cents AS dropped_effect
    FROM totals n LEFT JOIN totals o ON o.order_year = n.order_year - 1
        AND o.product_category IS NOT DISTINCT FROM n.product_category)
SELECT product_category, order_year,
       (ifnull(COLUMNS('revenue|effect'), 0)::DECIMAL(36, 0) * 0.01)::DECIMAL(38, 2)
FROM in_cents
