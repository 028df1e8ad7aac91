WITH $department_figures
SELECT department, items AS total_ordered, raw_reorders AS total_reordered,
       round_even(raw_reorders * 100 / items * 10, 0) / 10 AS reorder_rate_pct
FROM departments ORDER BY 4 DESC, 1
