WITH $order_line_pairs
SELECT if(is_first_order = 1, 'First Order', 'Repeat Order') AS order_type, count(DISTINCT order_id) AS total_orders,
       round_even(count(*) / total_orders * 100, 0) / 100 AS avg_basket_size,
       round_even(sum(is_reordered) * 100 / count(*) * 100, 0) / 100 AS reorder_rate_pct
FROM pairs GROUP BY is_first_order
