pairs AS (
    SELECT * FROM basket_orders JOIN (SELECT order_id, department, is_reordered FROM basket_lines) USING (order_id)
)
