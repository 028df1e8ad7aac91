SELECT product_name, department, aisle, count(*) AS frekuensi_dipesan, sum(reordered)::BIGINT AS total_reorder
FROM basket_lines GROUP BY ALL ORDER BY 4 DESC, 1, 2, 3 LIMIT 10
