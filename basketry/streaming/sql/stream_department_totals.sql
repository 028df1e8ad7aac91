WITH $newest_deliveries
SELECT department, count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (reordered = 1) AS reordered_items,
       round_even(reordered_items * 100 / total_items * 100, 0) / 100 AS reorder_rate_pct
FROM cleaned_lines GROUP BY department
