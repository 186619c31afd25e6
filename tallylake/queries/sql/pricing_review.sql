SELECT product_key, count(*) AS line_count,
       count(*) FILTER (fails) AS unprofitable_lines,
       ifnull(sum(gross_profit) FILTER (fails AND gross_profit < 0), 0) AS loss,
       count(*) FILTER (fails AND list_price < product_list_price) AS below_catalogue_lines,
       count(*) FILTER (fails AND gross_profit IS NULL) AS incomplete_lines
FROM (SELECT *, profitability_status = 'Unprofitable' AS fails FROM "@rated_lines")
GROUP BY product_key
HAVING unprofitable_lines > 0
