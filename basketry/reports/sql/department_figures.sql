departments AS (
    SELECT department, count(*) AS items, count(DISTINCT order_id) AS baskets, count(DISTINCT product_id) AS products,
           sum(is_reordered)::BIGINT AS reorders, sum(reordered)::BIGINT AS raw_reorders,
           avg(add_to_cart_order) AS mean_position
    FROM basket_lines GROUP BY ALL
)
