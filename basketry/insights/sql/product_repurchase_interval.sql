WITH placed AS (
    SELECT * FROM basket_orders WHERE order_id > 0 AND user_id > 0 AND order_number > 0
), visits AS (
    SELECT user_id, order_number,
           sum(greatest(max(days_since_prior_order)::DOUBLE, 0)) OVER (PARTITION BY user_id ORDER BY order_number)
               AS day
    FROM placed GROUP BY user_id, order_number
), purchases AS (
    SELECT DISTINCT user_id, product_id, order_number, day
    FROM basket_lines JOIN placed USING (order_id, user_id) JOIN visits USING (user_id, order_number)
    WHERE product_id <> 0
), waits AS (
    SELECT user_id, product_id, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number) AS days
    FROM purchases
)
SELECT product_id, count(*) AS intervals, count(DISTINCT user_id) AS customers, avg(days) AS mean_days,
       median(days) AS median_days
FROM waits WHERE days IS NOT NULL GROUP BY ALL
