WITH ranked AS (
    SELECT product_id, count(*) AS total_ordered, row_number() OVER best_first AS sales_rank,
           sum(count(*)) OVER best_first AS so_far, sum(count(*)) OVER () AS in_all
    FROM basket_lines WHERE product_id <> 0 GROUP BY product_id
    WINDOW best_first AS (ORDER BY count(*) DESC, product_id)
)
SELECT product_id, total_ordered, sales_rank, so_far / in_all AS cumulative_share,
       CASE WHEN (so_far - total_ordered) * 5 < in_all * 4 THEN 'A'
            WHEN (so_far - total_ordered) * 20 < in_all * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
