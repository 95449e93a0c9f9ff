WITH contents AS (SELECT DISTINCT order_id, product_id FROM current_lines),
twos AS (
    SELECT order_id, [a.product_id, b.product_id] AS items
    FROM contents a
    JOIN contents b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 5
),
threes AS (
    SELECT order_id, list_append(twos.items, product_id) AS items
    FROM twos
    JOIN contents USING (order_id)
    WHERE twos.items[2] < product_id
    QUALIFY count(*) OVER (PARTITION BY twos.items, product_id) >= 5
),
fours AS (
    SELECT order_id, list_append(threes.items, product_id) AS items
    FROM threes
    JOIN contents USING (order_id)
    WHERE threes.items[3] < product_id
)
SELECT array_to_string(items, ',') AS product_set, len(items)::INT AS set_size,
    count(*) AS order_count, count(*) / (SELECT count(DISTINCT order_id) FROM contents) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY items
HAVING count(*) >= 5
