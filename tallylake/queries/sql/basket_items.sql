SELECT DISTINCT ordernumber AS basket, productkey AS item
FROM factsalestable
WHERE ordernumber IS NOT NULL AND productkey IS NOT NULL
