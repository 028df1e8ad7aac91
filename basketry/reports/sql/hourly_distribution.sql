SELECT order_hour_of_day AS jam, count(*) AS jumlah_order FROM basket_orders GROUP BY ALL ORDER BY 1
