WITH raw AS (SELECT * FROM raw_orders),
$cleaned_orders
SELECT * EXCLUDE (fetched_at, products), products FROM cleaned
