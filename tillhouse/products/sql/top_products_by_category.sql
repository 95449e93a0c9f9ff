SELECT order_month AS sale_month, catalog_category AS category,
    (row_number() OVER (peers ORDER BY sum(total_price) DESC, product_id))::INT AS place,
    product_id,
    sum(total_price)::DECIMAL(18, 2) AS revenue,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price) / nullif(sum(sum(total_price)) OVER peers, 0) AS revenue_share
FROM current_lines
GROUP BY order_month, catalog_category, product_id
WINDOW peers AS (PARTITION BY order_month, catalog_category)
QUALIFY place <= 10
