WITH $distinct_deliveries
SELECT user_id, count(DISTINCT order_id) FILTER (order_id > 0) AS total_orders, max(order_number) AS last_order_number,
       max(total_products) AS largest_basket, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM cleaned WHERE user_id > 0 GROUP BY ALL
