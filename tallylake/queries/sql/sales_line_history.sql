WITH entries AS (
    SELECT * FROM "@clean_sales_lines"
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (ifnull(gender, 'Unknown') AS gender) FROM factsalesfeed),
opening AS (
    SELECT *, ifnull(list_price::DECIMAL(38, 2) * orderquantity, 0) AS revenue FROM entries
    QUALIFY (gender, orderquantity, list_price, product_cost) IS DISTINCT FROM
        lag((gender, orderquantity, list_price, product_cost)) OVER (
            PARTITION BY ordernumber, orderdatekey, customerkey, productkey
            ORDER BY sentat NULLS FIRST, messageid))
SELECT * EXCLUDE (messageid, sentat, revenue), (row_number() OVER line)::INT AS version, messageid,
       sentat AS valid_from, lead(sentat) OVER line AS valid_to,
       revenue - lag(revenue, 1, 0) OVER line AS revenue_change
FROM opening
WINDOW line AS (PARTITION BY ordernumber, orderdatekey, customerkey, productkey
                ORDER BY sentat NULLS FIRST, messageid)
