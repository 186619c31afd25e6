WITH versions AS (FROM "@clean_sales_lines" UNION ALL BY NAME FROM factsalesfeed)
SELECT * EXCLUDE (sentat) REPLACE (ifnull(gender, 'Unknown') AS gender),
       CASE WHEN messageid IS NULL THEN 'kept'
            WHEN bool_or(messageid IS NULL) OVER same_line THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM versions
WINDOW same_line AS (PARTITION BY ordernumber, orderdatekey, customerkey, productkey)
QUALIFY row_number() OVER (same_line ORDER BY sentat DESC NULLS LAST, messageid DESC) = 1
