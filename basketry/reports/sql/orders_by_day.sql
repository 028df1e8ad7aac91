SELECT day_name, count(*) AS total_orders
FROM (SELECT DISTINCT order_dow, order_day_name AS day_name, order_id FROM basket_orders)
GROUP BY order_dow, day_name ORDER BY order_dow, day_name
