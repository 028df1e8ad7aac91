SELECT order_day_name, count(*) AS total_orders FROM basket_orders GROUP BY ALL ORDER BY 2 DESC, 1
