SELECT ['aisle', 'department', 'total'][grouping(l.department) + grouping(l.aisle) + 1] AS rollup_level,
       coalesce(l.department, '(all)') AS department, coalesce(l.aisle, '(all)') AS aisle, count(*) AS total_items,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS total_users,
       count(DISTINCT product_id) AS unique_products, avg(is_reordered) AS reorder_share
FROM basket_lines l GROUP BY ROLLUP (l.department, l.aisle) HAVING count(*) > 0
