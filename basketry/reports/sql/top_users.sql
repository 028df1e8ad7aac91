SELECT user_id, count(DISTINCT order_id) AS total_order, max(order_number) AS order_terakhir_ke,
       round_even(avg(days_since_prior_order) * 10, 0) / 10 AS rata_hari_antar_order,
       sum(total_products)::BIGINT AS total_produk_dibeli
FROM basket_orders GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
