WITH $distinct_deliveries,
arrivals AS (
    SELECT delivery_id, count(*) AS copies, coalesce(max(len(products)), 0) AS raw_lines FROM raw_orders GROUP BY ALL
)
SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS deliveries, sum(copies - 1)::BIGINT AS replays,
       count(DISTINCT order_id) FILTER (order_id > 0) AS distinct_orders, sum(total_products)::BIGINT AS kept_lines,
       sum(raw_lines - total_products)::BIGINT AS dropped_lines, count(*) FILTER (total_products = 0) AS empty_baskets
FROM cleaned JOIN arrivals USING (delivery_id) GROUP BY ALL
