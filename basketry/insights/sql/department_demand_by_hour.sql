WITH slots AS (
    SELECT DISTINCT ON (order_id) order_id, order_dow, order_hour_of_day
    FROM basket_orders WHERE order_id <> 0 ORDER BY ingested_at DESC, order_dow, order_hour_of_day
)
SELECT department, order_dow, order_hour_of_day, count(*) AS total_items, count(DISTINCT order_id) AS total_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM basket_lines JOIN slots USING (order_id) GROUP BY 1, 2, 3
