hours AS (
    SELECT order_dow, day_name, peak_hour, count(*) AS total_orders
    FROM (SELECT DISTINCT order_dow, order_day_name, order_hour_of_day, order_id FROM basket_orders)
         AS placed (order_dow, day_name, peak_hour, order_id)
    GROUP BY ALL
)
