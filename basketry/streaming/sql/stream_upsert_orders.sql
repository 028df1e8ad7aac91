WITH $newest_deliveries
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day,
       days_since_prior_order::FLOAT AS days_since_prior_order, eval_set, total_products, order_day_name,
       is_first_order,
       order_time_category, delivery_id, fetched_at AS ingested_at
FROM cleaned
