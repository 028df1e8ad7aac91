WITH everything AS (
    SELECT * EXCLUDE (ingested_at), true AS is_order FROM basket_orders
    UNION ALL BY NAME SELECT order_id, user_id, false AS is_order FROM basket_lines
), audited AS (
    SELECT order_id, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS line_rows,
           coalesce(sum(total_products), 0)::BIGINT AS declared_lines, order_rows > 1 AS repeated,
           count(DISTINCT everything) FILTER (is_order) > 1 AS conflicting, order_rows = 0 AS orphan,
           order_rows > 0 AND declared_lines <> line_rows AS size_mismatch, count(DISTINCT user_id) > 1 AS user_conflict
    FROM everything GROUP BY order_id
)
SELECT * FROM audited WHERE repeated OR conflicting OR orphan OR size_mismatch OR user_conflict
