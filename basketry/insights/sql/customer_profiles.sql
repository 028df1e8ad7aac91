WITH activity AS (
    SELECT user_id, count(DISTINCT order_id) AS total_orders, max(order_number) AS last_order_number,
           avg(days_since_prior_order) FILTER (days_since_prior_order > 0) AS mean_gap_days
    FROM basket_orders WHERE user_id <> 0 GROUP BY ALL
), timing AS (
    SELECT DISTINCT ON (user_id) user_id, order_time_category AS favourite_time_category
    FROM basket_orders GROUP BY ALL ORDER BY count(*) DESC, 2
), volume AS (
    SELECT user_id, count(*) AS items, count(DISTINCT product_id) AS products, avg(is_reordered) AS reorder_share
    FROM basket_lines GROUP BY ALL
), taste AS (
    SELECT DISTINCT ON (user_id) user_id, department AS favourite_department
    FROM basket_lines GROUP BY ALL ORDER BY count(*) DESC, 2
)
SELECT activity.*, favourite_time_category, coalesce(items, 0) AS total_items, coalesce(products, 0) AS unique_products,
       reorder_share, favourite_department
FROM activity JOIN timing USING (user_id) LEFT JOIN volume USING (user_id) LEFT JOIN taste USING (user_id)
