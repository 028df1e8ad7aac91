SELECT order_number, count(DISTINCT user_id) AS customers,
       count(DISTINCT user_id) FILTER (order_number < last_number) AS returned, returned / customers AS return_share,
       count(DISTINCT user_id) FILTER (is_first_order = 1) AS flagged_first
FROM (
    SELECT *, max(order_number) OVER (PARTITION BY user_id) AS last_number
    FROM basket_orders WHERE user_id <> 0 AND order_number > 0
)
GROUP BY order_number
