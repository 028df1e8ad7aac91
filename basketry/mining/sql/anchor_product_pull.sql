WITH $basket_members,
anchors AS (
    SELECT order_id, product_id AS anchor_id, count(*) OVER (PARTITION BY product_id) AS anchor_baskets FROM members
    WHERE opens
)
SELECT anchor_id, row_number() OVER (PARTITION BY anchor_id ORDER BY count(*) DESC, product_id)::INT AS companion_rank,
       product_id, anchor_baskets, count(*) AS baskets_together, count(*) / anchor_baskets AS pull_share
FROM anchors JOIN members USING (order_id) WHERE product_id <> anchor_id
GROUP BY anchor_id, product_id, anchor_baskets QUALIFY companion_rank <= 3
