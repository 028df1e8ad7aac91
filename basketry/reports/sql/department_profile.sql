WITH $department_figures
SELECT row_number() OVER (ORDER BY items DESC, department) AS dept_rank, department, items AS total_items,
       round_even(reorders * 100 / items * 10, 0) / 10 AS reorder_rate_pct, baskets AS total_orders,
       products AS unique_products
FROM departments ORDER BY 1
