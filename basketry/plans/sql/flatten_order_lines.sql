WITH raw AS (SELECT * FROM raw_orders),
$cleaned_orders
SELECT delivery_id, order_id, user_id, product_id, product_name, aisle_id, aisle, department_id, department,
       add_to_cart_order, reordered, is_reordered
FROM cleaned_lines
