$basket_members,
occurrences (order_id, ids, baskets) AS (
    SELECT DISTINCT order_id, []::BIGINT[], 0::BIGINT FROM members
    UNION ALL
    SELECT * FROM (
        SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS found
        FROM occurrences JOIN members USING (order_id)
        WHERE len(ids) < 4 AND (len(ids) = 0 OR product_id > ids[-1])
    )
    WHERE found >= 15 AND found * 1000 >= (FROM basket_count)
), frequent AS (
    SELECT DISTINCT ids, baskets FROM occurrences WHERE len(ids) > 0
)
