-- From json_texts (doc_id, text, staged): verdicts, json_orders and json_lines, with missing text as ''.
roots AS (
    SELECT doc_id, staged, CASE WHEN json_valid(text) THEN text::JSON END AS root FROM json_texts
), order_arrays AS (
    SELECT doc_id, staged, if(json_type(root) = 'ARRAY', 'array', 'envelope') AS shape,
           CASE WHEN json_type(root) = 'ARRAY' AND staged THEN root
                WHEN json_type(root) = 'OBJECT' THEN coalesce(json_extract(root, '/orders'), '[]'::JSON) END AS items
    FROM roots
), order_objects AS (
    SELECT *, coalesce(json_extract(object, '/products'), '[]'::JSON) AS items
    FROM (
        SELECT doc_id, staged, unnest(elements) AS object, generate_subscripts(elements, 1) AS order_pos
        FROM (SELECT *, json_extract(items, '$$[*]') AS elements FROM order_arrays)
    )
), objects AS (
    SELECT doc_id, staged, order_pos, 0 AS line_pos, object, json_type(items) = 'ARRAY' AS basket_ok FROM order_objects
    UNION ALL
    SELECT doc_id, staged, order_pos, generate_subscripts(elements, 1), unnest(elements), true
    FROM (SELECT *, json_extract(items, '$$[*]') AS elements FROM order_objects)
), field_kinds (of_line, field, kind, derived) AS (
    VALUES (false, 'order_id', 'wide', false), (false, 'user_id', 'wide', false),
           (false, 'order_number', 'wide', false), (false, 'order_dow', 'narrow', false),
           (false, 'order_hour_of_day', 'narrow', false), (false, 'days_since_prior_order', 'gap', false),
           (false, 'eval_set', 'text', false), (false, 'total_products', 'wide', true),
           (false, 'order_day_name', 'text', true), (false, 'is_first_order', 'narrow', true),
           (false, 'order_time_category', 'text', true),
           (true, 'product_id', 'wide', false), (true, 'product_name', 'text', false),
           (true, 'aisle_id', 'wide', false), (true, 'aisle', 'text', false),
           (true, 'department_id', 'wide', false), (true, 'department', 'text', false),
           (true, 'add_to_cart_order', 'wide', false), (true, 'reordered', 'narrow', false),
           (true, 'is_reordered', 'narrow', true)
), tokens AS (
    SELECT doc_id, staged, order_pos, line_pos, field, kind,
           json_extract(object, '/' || field) AS token,
           json_type(token) AS json_kind,
           json_extract_string(token, '$$') AS content,
           json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           coalesce(token::VARCHAR IN ('null', 'false') OR (is_number AND TRY_CAST(content AS DOUBLE) = 0)
                    OR (token::VARCHAR IN ('""', '[]', '{}') AND (staged OR kind <> 'gap')), true) AS missing
    FROM objects JOIN field_kinds ON of_line = (line_pos > 0) AND (staged OR NOT derived)
), readings AS (
    SELECT doc_id, staged, order_pos, line_pos, field, kind,
           CASE WHEN kind IN ('text', 'gap') THEN NULL WHEN missing THEN 0 WHEN json_kind = 'BOOLEAN' THEN 1
                WHEN regexp_full_match(content, ' *[+-]?[0-9]+ *') THEN TRY_CAST(content AS BIGINT)
                WHEN is_number THEN TRY_CAST(trunc(content::DOUBLE) AS BIGINT) END AS whole,
           CASE WHEN kind <> 'gap' THEN NULL WHEN missing THEN 0 WHEN json_kind = 'BOOLEAN' THEN 1
                WHEN regexp_full_match(content, '[ 0-9.eE+-]+') THEN TRY_CAST(content AS DOUBLE) END AS gap,
           CASE WHEN kind <> 'text' THEN NULL WHEN missing THEN '' WHEN json_kind = 'VARCHAR' THEN content END AS text
    FROM tokens
), records AS (
    SELECT doc_id, order_pos, line_pos,
           map_from_entries(list((field, whole))) AS wholes, map_from_entries(list((field, text))) AS texts,
           max(gap) AS gap_days,
           bool_and(whole IS NOT NULL OR gap IS NOT NULL OR text IS NOT NULL) AS readable,
           bool_and(whole BETWEEN 0 AND if(kind = 'narrow', 255, 4294967295)) AS in_range,
           NOT coalesce(bool_or(NOT staged AND field = 'product_name' AND trim(text, $white_space) = ''), false)
               AS counts
    FROM readings GROUP BY doc_id, order_pos, line_pos
), verdicts AS (
    SELECT doc_id, shape,
           CASE WHEN json_type(items) IS DISTINCT FROM 'ARRAY' OR doc_id IN (
                    SELECT doc_id FROM objects WHERE json_type(object) IS DISTINCT FROM 'OBJECT' OR NOT basket_ok
                ) THEN 'malformed'
                WHEN doc_id IN (SELECT doc_id FROM records WHERE counts AND NOT readable) THEN 'bad_value'
                WHEN doc_id IN (SELECT doc_id FROM records WHERE counts AND NOT in_range) THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM order_arrays
), json_orders AS (
    SELECT doc_id, verdict, order_pos, wholes['order_id'] AS order_id, wholes['user_id'] AS user_id,
           wholes['order_number'] AS order_number, wholes['order_dow'] AS order_dow,
           wholes['order_hour_of_day'] AS order_hour_of_day, gap_days AS days_since_prior_order,
           texts['eval_set'] AS eval_set, wholes, texts
    FROM records JOIN verdicts USING (doc_id) WHERE line_pos = 0 AND verdict IN ('ok', 'out_of_range')
), json_lines AS (
    SELECT doc_id, verdict, order_pos, line_pos, wholes['product_id'] AS product_id,
           texts['product_name'] AS product_name, wholes['aisle_id'] AS aisle_id, texts['aisle'] AS aisle,
           wholes['department_id'] AS department_id, texts['department'] AS department,
           wholes['add_to_cart_order'] AS add_to_cart_order, wholes['reordered'] AS reordered,
           TRY_CAST(wholes['is_reordered'] AS INT) AS is_reordered
    FROM records JOIN verdicts USING (doc_id) WHERE line_pos > 0 AND verdict IN ('ok', 'out_of_range')
)
