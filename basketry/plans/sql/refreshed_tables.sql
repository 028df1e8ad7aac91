$cleaned_responses,
both_tables AS (
    SELECT fetched_at, 'orders' AS table_name, order_id, user_id, order_number,
           order_dow::INT AS order_dow, order_hour_of_day::INT AS order_hour_of_day,
           days_since_prior_order::FLOAT AS days_since_prior_order, eval_set, total_products, order_day_name,
           is_first_order, order_time_category
    FROM cleaned WHERE verdict = 'ok'
    UNION ALL BY NAME
    SELECT fetched_at, 'order_products' AS table_name, order_id, user_id, product_id, product_name, aisle_id, aisle,
           department_id, department, add_to_cart_order, reordered::INT AS reordered, is_reordered
    FROM cleaned_lines WHERE verdict = 'ok'
)
