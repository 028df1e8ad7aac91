WITH keyed (table_name, lead_key, minor_key) AS (
    SELECT 'orders', user_id, order_id FROM basket_orders
    UNION ALL SELECT 'order_products', order_id, product_id FROM basket_lines
)
SELECT table_name, lead_key, count(*) AS row_count, min(place) AS first_position, max(place) AS last_position,
       min(minor_key) AS first_minor_key, max(minor_key) AS last_minor_key
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY lead_key, minor_key) AS place FROM keyed)
GROUP BY ALL
