SELECT 'orders' AS table_name, count(*) AS row_count, count(DISTINCT ingested_at) AS load_times,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM basket_orders
UNION ALL
SELECT 'order_products', count(*), count(DISTINCT ingested_at), min(ingested_at), max(ingested_at) FROM basket_lines
