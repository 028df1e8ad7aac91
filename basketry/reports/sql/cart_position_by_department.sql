WITH $department_figures
SELECT department, items AS total_items, round_even(mean_position * 100, 0) / 100 AS avg_cart_position
FROM departments ORDER BY 3, 1
