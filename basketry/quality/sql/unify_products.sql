WITH RECURSIVE named AS (
    SELECT product_id, trim(product_name, $white_space) AS name, nfc_normalize(lower(name)) AS form
    FROM basket_lines WHERE product_id <> 0
), forms AS (
    SELECT DISTINCT product_id, form FROM named WHERE form NOT IN ('', 'unknown')
), matches AS (
    SELECT DISTINCT a.product_id AS one, b.product_id AS other FROM forms a JOIN forms b USING (form)
), reached (product_id, member) AS (
    SELECT product_id, product_id FROM named
    UNION
    SELECT product_id, other FROM reached JOIN matches ON member = one
), grouped AS (
    FROM named JOIN (SELECT product_id, min(member) AS canonical_id FROM reached GROUP BY ALL) USING (product_id)
), chosen AS (
    SELECT DISTINCT ON (canonical_id) canonical_id, name
    FROM grouped WHERE form NOT IN ('', 'unknown') GROUP BY ALL ORDER BY count(*) DESC, name
), counted AS (
    SELECT product_id, canonical_id, count(*) AS line_count FROM grouped GROUP BY ALL
)
SELECT product_id, canonical_id, coalesce(name, 'unknown') AS canonical_name, line_count,
       sum(line_count) OVER (PARTITION BY canonical_id)::BIGINT AS group_lines
FROM counted LEFT JOIN chosen USING (canonical_id)
