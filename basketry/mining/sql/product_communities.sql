WITH RECURSIVE $recurring_pairs,
links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM pairs WHERE baskets_both * 10 >= baskets_a + baskets_b - baskets_both
), reachable (product_id, other) AS (
    SELECT product_id, product_id FROM singles
    UNION
    SELECT neighbour, other FROM reachable JOIN links USING (product_id) WHERE other < neighbour
)
SELECT product_id, min(other) AS community_id, count(*) OVER (PARTITION BY min(other)) AS community_size,
       (SELECT count(*) FROM links WHERE links.product_id = reachable.product_id) AS links
FROM reachable GROUP BY product_id
