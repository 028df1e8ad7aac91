WITH $judged_responses,
requests AS (
    SELECT endpoint_url, fetched_at, coalesce(verdict, if(status_code IS NULL, 'no_answer', 'http_error')) AS outcome,
           (SELECT count(*) FROM json_orders o WHERE o.doc_id = response_id AND o.verdict = 'ok') AS order_count
    FROM api_responses LEFT JOIN verdicts ON doc_id = response_id
)
SELECT endpoint_url, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS usable,
       count(*) FILTER (outcome = 'no_answer') AS no_answer, count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'malformed') AS malformed, count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'out_of_range') AS out_of_range, sum(order_count)::BIGINT AS orders_delivered,
       max(fetched_at) FILTER (outcome = 'ok') AS last_usable_at,
       last_usable_at IS DISTINCT FROM max(fetched_at) AS is_failing
FROM requests GROUP BY endpoint_url
