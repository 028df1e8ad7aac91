WITH $order_line_pairs
SELECT department, count(*) AS total_items FROM pairs WHERE is_first_order = 1 GROUP BY ALL ORDER BY 2 DESC, 1
