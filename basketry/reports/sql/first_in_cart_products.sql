SELECT product_name, department, count(*) AS times_added_first
FROM basket_lines WHERE add_to_cart_order = 1 GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10
