SELECT productkey AS product_key,
       trim(product_name, ' ') AS product_name,
       array_to_string(
           [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(color, ' '), ' ')], ' '
       ) AS product_color,
       trim(productsubcategoryname, ' ') AS product_subcategory,
       trim(productcategoryname, ' ') AS product_category,
       standardcost AS standard_cost,
       listprice AS product_list_price
FROM dimproducttable
LEFT JOIN dimproductsubcategorytable USING (productsubcategorykey)
LEFT JOIN dimproductcategorytable USING (productcategorykey)
