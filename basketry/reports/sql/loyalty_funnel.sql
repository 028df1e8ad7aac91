WITH facts AS (
    SELECT order_id, bool_or(is_first_order = 0) AS is_repeat, bool_or(is_reordered = 1) AS any_reorder,
           round_even(sum(is_reordered) * 100 / count(is_reordered), 0) AS rate
    FROM basket_orders LEFT JOIN basket_lines USING (order_id) GROUP BY ALL
)
SELECT unnest(['Total Orders', 'Repeat Orders', 'Repeat + Reordered Item', 'High Loyalty (reorder >50%)'])
    AS funnel_step,
       unnest([count(*), count(*) FILTER (is_repeat), count(*) FILTER (is_repeat AND any_reorder),
               count(*) FILTER (is_repeat AND rate > 50)]) AS total
FROM facts
