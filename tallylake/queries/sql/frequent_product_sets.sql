WITH support AS (
    SELECT greatest(5, ceil(count(DISTINCT basket) / 20000)) AS needed FROM "@basket_items"),
twos AS (
    SELECT basket, [a.item, b.item] AS members
    FROM "@basket_items" a JOIN "@basket_items" b USING (basket) WHERE a.item < b.item
    QUALIFY count(*) OVER (PARTITION BY members) >= (FROM support)),
threes AS (
    SELECT basket, list_append(twos.members, item) AS members
    FROM twos JOIN "@basket_items" USING (basket) WHERE twos.members[2] < item
    QUALIFY count(*) OVER (PARTITION BY twos.members, item) >= (FROM support)),
fours AS (
    SELECT basket, list_append(threes.members, item) AS members
    FROM threes JOIN "@basket_items" USING (basket) WHERE threes.members[3] < item
    QUALIFY count(*) OVER (PARTITION BY threes.members, item) >= (FROM support))
SELECT array_to_string(members, ',') AS product_keys, len(members)::INT AS set_size,
       count(*) AS order_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY members
