WITH $cleaned_responses
SELECT doc_id AS response_id, order_pos::INT AS order_pos, order_id, user_id, order_number, order_dow,
       order_hour_of_day, days_since_prior_order, eval_set, raw_lines
FROM cleaned
