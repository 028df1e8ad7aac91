WITH $order_line_pairs
SELECT order_dow, order_day_name AS day_name, count(DISTINCT order_id) AS total_orders, count(*) AS total_items,
       round_even(total_items / total_orders * 100, 0) / 100 AS avg_basket_size
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2
