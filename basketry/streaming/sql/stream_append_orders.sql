WITH $distinct_deliveries
SELECT delivery_id, fetched_at AS ingested_at, order_id, user_id, order_day_name, is_first_order, order_time_category,
       total_products AS line_rows
FROM cleaned
