SELECT * FROM ($department_reorder_rate) AS rates (product_category, total_items_purchased, total_reordered)
ORDER BY 4 DESC, 1
