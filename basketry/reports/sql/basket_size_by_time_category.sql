WITH $order_line_pairs
SELECT order_time_category AS time_category,
       round_even(count(*) / count(DISTINCT order_id) * 100, 0) / 100 AS avg_basket_size
FROM pairs GROUP BY ALL ORDER BY 2 DESC, 1
