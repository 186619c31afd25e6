-- The preferred copy of each business key, before its gender is filled.
SELECT * FROM factsalestable
QUALIFY row_number() OVER (
    PARTITION BY ordernumber, orderdatekey, customerkey, productkey
    ORDER BY orderquantity NULLS LAST, list_price NULLS LAST, product_cost NULLS LAST,
             gender NULLS LAST) = 1
