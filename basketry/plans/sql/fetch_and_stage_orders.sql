WITH $cleaned_responses
SELECT strftime(fetched_at, 'orders_%Y%m%d_%H%M%S') AS batch_name, order_id, user_id, order_number, order_dow,
       order_hour_of_day, days_since_prior_order, eval_set, total_products, order_day_name, is_first_order,
       order_time_category, products
FROM cleaned
