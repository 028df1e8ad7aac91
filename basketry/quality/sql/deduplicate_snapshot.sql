SELECT * EXCLUDE (ingested_at), max(ingested_at) AS ingested_at, count(*) AS copies
FROM (
    SELECT 'orders' AS table_name, * FROM basket_orders
    UNION ALL BY NAME SELECT 'order_products' AS table_name, * FROM basket_lines
)
GROUP BY ALL
