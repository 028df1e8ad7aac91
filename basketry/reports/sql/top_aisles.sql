SELECT aisle, department, count(*) AS total_items FROM basket_lines GROUP BY ALL ORDER BY 3 DESC, 1, 2 LIMIT 10
