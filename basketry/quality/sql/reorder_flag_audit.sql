WITH numbers AS (
    SELECT order_id, user_id, min(order_number) AS number FROM basket_orders WHERE order_number > 0 GROUP BY ALL
), checked AS (
    SELECT department, is_reordered = 1 AS flagged, number > min(number) OVER (PARTITION BY user_id, product_id) AS seen
    FROM basket_lines JOIN numbers USING (order_id, user_id) WHERE 0 NOT IN (order_id, user_id, product_id)
)
SELECT department, count(*) AS checked_lines,
       count(*) FILTER (flagged AND seen) AS flagged_seen, count(*) FILTER (flagged AND NOT seen) AS flagged_unseen,
       count(*) FILTER (NOT flagged AND seen) AS unflagged_seen,
       count(*) FILTER (NOT flagged AND NOT seen) AS unflagged_unseen
FROM checked GROUP BY ALL
