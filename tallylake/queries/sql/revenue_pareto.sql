SELECT product_key, product_name, product_category, product_subcategory, total_revenue,
       revenue_rank, cumulative_revenue, revenue_contribution_pct, cumulative_revenue_pct
FROM "@classified_products"
