WITH deliveries AS (
    SELECT DISTINCT order_id, fetched_at, delivery_id,
           (user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, eval_set, products) AS content
    FROM raw_orders WHERE order_id > 0
), changes AS (
    SELECT *, content IS DISTINCT
    FROM lag(content) OVER (PARTITION BY order_id ORDER BY fetched_at, delivery_id) AS changed
    FROM deliveries
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY order_id ORDER BY fetched_at, delivery_id) AS version_no
    FROM changes
)
SELECT order_id, version_no, first(delivery_id ORDER BY fetched_at, delivery_id) AS first_delivery_id,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to,
       count(*) AS deliveries
FROM numbered GROUP BY order_id, version_no
