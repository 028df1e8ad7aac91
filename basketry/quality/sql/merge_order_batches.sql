WITH $newest_deliveries,
stored AS (
    SELECT order_id, user_id, ingested_at, false AS is_line, NULL::INT AS reordered FROM basket_orders
    UNION ALL SELECT order_id, user_id, ingested_at, true, reordered FROM basket_lines
), merged AS (
    SELECT * FROM stored ANTI JOIN cleaned USING (order_id)
    UNION ALL SELECT order_id, user_id, fetched_at, false, NULL FROM cleaned
    UNION ALL SELECT order_id, user_id, fetched_at, true, reordered FROM cleaned_lines
)
SELECT order_id,
       CASE WHEN order_id NOT IN (SELECT order_id FROM cleaned) THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM stored) THEN 'updated' ELSE 'inserted' END AS action,
       min(user_id) AS user_id, count(*) FILTER (NOT is_line) AS order_rows, count(*) FILTER (is_line) AS line_rows,
       count(*) FILTER (reordered = 1) AS reordered_lines, max(ingested_at) AS ingested_at
FROM merged GROUP BY order_id
