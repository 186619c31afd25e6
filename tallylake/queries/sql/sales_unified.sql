SELECT ordernumber AS order_number, orderdatekey AS order_date_key,
       fulldatealternatekey AS order_date, calendaryear AS order_year,
       englishmonthname AS order_month,
       customerkey AS customer_key, c.* EXCLUDE (customer_key),
       productkey AS product_key, p.* EXCLUDE (product_key, standard_cost, product_list_price),
       orderquantity AS order_quantity, list_price, product_cost, standard_cost, product_list_price,
       (list_price::DECIMAL(38, 2) * orderquantity)::DECIMAL(38, 2) AS total_sales,
       (product_cost::DECIMAL(38, 2) * orderquantity)::DECIMAL(38, 2) AS total_cost,
       total_sales - total_cost AS gross_profit
FROM "@clean_sales_lines"
LEFT JOIN "@customer_geography" c ON c.customer_key = customerkey
LEFT JOIN "@product_hierarchy" p ON p.product_key = productkey
LEFT JOIN dimdatetable ON datekey = orderdatekey
