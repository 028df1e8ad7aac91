raw AS (SELECT DISTINCT ON (delivery_id) * FROM raw_orders),
$cleaned_orders
