WITH $orders_per_hour
SELECT DISTINCT ON (order_dow) * EXCLUDE (order_dow) FROM hours ORDER BY order_dow, total_orders DESC, peak_hour,
       day_name
