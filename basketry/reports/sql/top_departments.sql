WITH $department_figures
SELECT department, items AS total_items_ordered, baskets AS jumlah_order FROM departments ORDER BY 2 DESC, 1 LIMIT 10
