$judged_responses,
raw AS (
    SELECT json_orders.* EXCLUDE (wholes, texts), fetched_at, products, coalesce(len(products), 0) AS raw_lines
    FROM json_orders
    JOIN api_responses ON response_id = doc_id
    LEFT JOIN (
        SELECT doc_id, order_pos, list(json_lines ORDER BY line_pos) AS products FROM json_lines GROUP BY ALL
    ) USING (doc_id, order_pos)
),
$cleaned_orders
