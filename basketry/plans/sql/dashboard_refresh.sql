SELECT 'orders_by_day' AS panel, day_name AS label, NULL::VARCHAR AS detail, total_orders::DOUBLE AS amount
FROM ($orders_by_day)
UNION ALL SELECT 'top_products', product_name, department, total_ordered FROM ($top_products)
UNION ALL SELECT 'department_volume', department, NULL, total_products_sold FROM ($department_volume)
UNION ALL SELECT 'reorder_rate', product_category, NULL, reorder_rate_pct FROM ($category_reorder_rate)
UNION ALL SELECT 'first_vs_repeat', order_type, NULL, total FROM ($first_vs_repeat)
UNION ALL SELECT 'peak_hours', day_name, peak_hour::VARCHAR, total_orders FROM ($peak_hours_as_written)
