SELECT product_name, department, count(*) AS total_ordered FROM basket_lines GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10
