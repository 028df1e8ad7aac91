WITH $department_figures
SELECT department, items AS total_products_sold FROM departments ORDER BY 2 DESC, 1
