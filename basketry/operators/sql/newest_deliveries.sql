raw AS (
    SELECT * FROM raw_orders WHERE order_id > 0
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
),
$cleaned_orders
