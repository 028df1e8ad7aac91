WITH names AS (
    SELECT product_id, first(product_name ORDER BY votes DESC, product_name) AS product_name,
           sum(votes)::BIGINT AS line_count, count(*) AS name_variants
    FROM (SELECT product_id, product_name, count(*) AS votes FROM basket_lines WHERE product_id <> 0 GROUP BY ALL)
    GROUP BY product_id
), categories AS (
    SELECT DISTINCT ON (product_id) product_id, department, aisle, count(*) OVER (PARTITION BY product_id) AS variants
    FROM basket_lines WHERE 'unknown' NOT IN (department, aisle)
    GROUP BY product_id, department, aisle ORDER BY count(*) DESC, department, aisle
)
SELECT product_id, product_name, coalesce(department, 'unknown') AS department, coalesce(aisle, 'unknown') AS aisle,
       line_count, name_variants, coalesce(variants, 0) AS category_variants
FROM names LEFT JOIN categories USING (product_id)
