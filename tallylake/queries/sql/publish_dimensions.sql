SELECT 'dim_customer' AS table_name, count(*) AS row_count, 5 AS column_count FROM dimcustomertable
UNION ALL SELECT 'dim_region', count(*), 4 FROM dimregiontable
UNION ALL SELECT 'dim_product', count(*), 6 FROM dimproducttable
UNION ALL SELECT 'dim_product_subcategory', count(*), 3 FROM dimproductsubcategorytable
UNION ALL SELECT 'dim_product_category', count(*), 2 FROM dimproductcategorytable
UNION ALL SELECT 'dim_date', count(*), 4 FROM dimdatetable
