WITH used AS (
    SELECT unnest(['dimcustomertable', 'dimproducttable', 'dimdatetable']) AS dimension_table,
           unnest([customerkey, productkey, orderdatekey]) AS key_value,
           list_price::DECIMAL(38, 2) * orderquantity AS sales
    FROM "@clean_sales_lines"),
listed (dimension_table, key_value, listings) AS (
    SELECT 'dimcustomertable', customerkey, count(*) FROM dimcustomertable GROUP BY ALL
    UNION ALL SELECT 'dimproducttable', productkey, count(*) FROM dimproducttable GROUP BY ALL
    UNION ALL SELECT 'dimdatetable', datekey, count(*) FROM dimdatetable GROUP BY ALL)
SELECT dimension_table, key_value, ifnull(listings, 0) AS dimension_rows, count(*) AS line_count,
       ifnull(sum(sales), 0) AS revenue
FROM used LEFT JOIN listed USING (dimension_table, key_value)
WHERE dimension_rows <> 1
GROUP BY ALL
