WITH stages (stage, stage_order, row_count, revenue) AS (
    SELECT 'raw', 1, count(*), ifnull(sum(list_price::DECIMAL(38, 2) * orderquantity), 0)
    FROM factsalestable
    UNION ALL
    SELECT 'deduplicated', 2, count(*), ifnull(sum(list_price::DECIMAL(38, 2) * orderquantity), 0)
    FROM "@clean_sales_lines"
    UNION ALL
    SELECT 'unified', 3, count(*), ifnull(sum(total_sales), 0) FROM "@sales_unified"
    UNION ALL
    SELECT 'enriched', 4, count(*), ifnull(sum(total_sales), 0) FROM "@sales_enriched")
SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_order) AS row_change,
       revenue - lag(revenue) OVER (ORDER BY stage_order) AS revenue_change
FROM stages
