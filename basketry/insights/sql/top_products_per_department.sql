SELECT department, row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_name)::INT
    AS product_rank,
       product_name, count(*) AS total_ordered,
       count(*) / sum(count(*)) OVER (PARTITION BY department) AS department_share
FROM basket_lines GROUP BY department, product_name QUALIFY product_rank <= 10
