WITH $department_figures
SELECT department, items AS total_items, reorders AS reordered_items,
       round_even(reorders * 100 / items * 100, 0) / 100 AS reorder_rate_pct
FROM departments ORDER BY 4 DESC, 1
