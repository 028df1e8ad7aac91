members AS (
    SELECT order_id, product_id, bool_or(add_to_cart_order = 1) AS opens
    FROM basket_lines WHERE order_id <> 0 AND product_id <> 0 GROUP BY ALL
), singles AS (
    SELECT product_id, count(*) AS baskets FROM members GROUP BY ALL
), basket_count AS (
    SELECT count(DISTINCT order_id) FROM members
)
