SELECT order_number, order_date_key, customer_key, product_key, total_sales, total_cost,
       gross_profit, profit_margin_pct, markup_pct, order_value_category, profitability_status,
       price_tier, is_bulk_order
FROM "@rated_lines"
