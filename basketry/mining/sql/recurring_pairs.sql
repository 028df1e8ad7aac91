$basket_members,
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
           x.baskets AS baskets_a, y.baskets AS baskets_b
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
    JOIN singles x ON x.product_id = a.product_id JOIN singles y ON y.product_id = b.product_id
    GROUP BY ALL HAVING count(*) >= 5
)
