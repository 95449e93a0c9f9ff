SELECT product_id, total_revenue, revenue_rank, cumulative_revenue, cumulative_share, abc_category
FROM revenue_classes
