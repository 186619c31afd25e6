SELECT * EXCLUDE (found), if(found = '', 'accepted', 'quarantined') AS status,
       nullif(found, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        if(row_number() OVER (
            PARTITION BY ordernumber, orderdatekey, customerkey, productkey
            ORDER BY orderquantity, list_price, product_cost, gender) > 1, 'duplicate', NULL),
        if(productkey IN (SELECT productkey FROM dimproducttable), NULL, 'unknown_product'),
        if(customerkey IN (SELECT customerkey FROM dimcustomertable), NULL, 'unknown_customer'),
        if(orderdatekey IN (SELECT datekey FROM dimdatetable), NULL, 'unknown_date'),
        if(orderquantity < 0, 'negative_quantity', NULL),
        if(list_price < 0, 'negative_price', NULL),
        if(product_cost < 0, 'negative_cost', NULL)) AS found
    FROM factsalestable)
