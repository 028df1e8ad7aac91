SELECT count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS total_users,
       count(*) AS total_products_ordered, coalesce(sum(total_products), 0)::BIGINT AS total_items,
       round_even(avg(total_products) * 10, 0) / 10 AS avg_products_per_order
FROM basket_orders
