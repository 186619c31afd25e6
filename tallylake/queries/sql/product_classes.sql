SELECT product_key, product_name, product_category, product_subcategory, total_revenue,
       revenue_contribution_pct, abc_classification, performance_status
FROM "@classified_products"
