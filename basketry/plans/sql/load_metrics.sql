WITH $cleaned_responses,
contents AS (
    SELECT doc_id, count(*) AS order_count, sum(raw_lines) AS line_count, sum(total_products) AS named_count
    FROM cleaned GROUP BY ALL
)
SELECT fetched_at, count(*) AS requests,
       count(*) FILTER (verdict IS NULL) AS failed,
       count(*) FILTER (verdict IN ('malformed', 'bad_value')) AS unreadable,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range,
       count(*) FILTER (verdict = 'ok') AS loaded,
       coalesce(sum(order_count), 0)::BIGINT AS orders_received,
       coalesce(sum(line_count), 0)::BIGINT AS lines_received,
       coalesce(sum(order_count) FILTER (verdict = 'ok'), 0)::BIGINT AS order_rows,
       coalesce(sum(named_count) FILTER (verdict = 'ok'), 0)::BIGINT AS line_rows
FROM api_responses LEFT JOIN verdicts ON doc_id = response_id LEFT JOIN contents USING (doc_id)
GROUP BY fetched_at
