SELECT ordernumber, orderdatekey, customerkey, productkey, count(*) AS copies,
       count(DISTINCT row(orderquantity, list_price, product_cost)) AS versions,
       min(list_price::DECIMAL(38, 2) * orderquantity) AS lowest_sales,
       max(list_price::DECIMAL(38, 2) * orderquantity) AS highest_sales
FROM factsalestable
GROUP BY ALL
HAVING versions > 1
