SELECT department, time_category, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       avg(is_reordered) AS reorder_share
FROM basket_lines
JOIN (SELECT order_id, min(order_time_category) AS time_category FROM basket_orders GROUP BY ALL) USING (order_id)
GROUP BY ALL ORDER BY 1, 2
