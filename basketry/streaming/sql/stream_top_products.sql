WITH $distinct_deliveries,
windowed AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(unnest(range(0, 60, 10))) AS window_start,
           product_name, department
    FROM cleaned_lines
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_name, department)::INT
           AS product_rank,
       product_name, department, count(*) AS total_ordered
FROM windowed GROUP BY window_start, product_name, department QUALIFY product_rank <= 10
