WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets,
        count(DISTINCT order_id) OVER () AS all_baskets
    FROM (SELECT DISTINCT order_id, product_id FROM current_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    count(*) / a.all_baskets AS support,
    count(*) / a.baskets AS confidence_a_to_b,
    count(*) / b.baskets AS confidence_b_to_a,
    count(*) * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM contents a
JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 3
