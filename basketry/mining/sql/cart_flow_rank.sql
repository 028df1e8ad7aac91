WITH RECURSIVE placed AS (
    SELECT * FROM basket_lines WHERE 0 NOT IN (order_id, product_id, add_to_cart_order)
), edges AS MATERIALIZED (
    SELECT a.product_id AS source, b.product_id AS target, count(DISTINCT a.order_id) AS weight
    FROM placed a JOIN placed b ON a.order_id = b.order_id AND b.add_to_cart_order = a.add_to_cart_order + 1
    WHERE a.product_id <> b.product_id GROUP BY ALL
), nodes AS MATERIALIZED (
    SELECT product_id, sum(incoming)::BIGINT AS in_weight, sum(outgoing)::BIGINT AS out_weight, count(*) OVER () AS n
    FROM (SELECT target, weight, 0 FROM edges UNION ALL SELECT source, 0, weight FROM edges)
        ends (product_id, incoming, outgoing)
    GROUP BY product_id
), scores (step, product_id, in_weight, out_weight, score) AS (
    SELECT 0, product_id, in_weight, out_weight, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_id, scores.in_weight, scores.out_weight,
           0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(inflow, 0)
               + sum(if(scores.out_weight = 0, score, 0)) OVER () / n)
    FROM scores JOIN nodes USING (product_id)
    LEFT JOIN (
        SELECT target, sum(score * weight / out_weight) AS inflow FROM edges JOIN scores ON product_id = source
        GROUP BY ALL
    ) ON target = product_id
    WHERE step < 20
)
SELECT product_id, in_weight, out_weight, score FROM scores WHERE step = 20
