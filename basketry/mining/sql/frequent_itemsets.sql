WITH RECURSIVE $frequent_sets
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets,
       baskets / (FROM basket_count) AS support
FROM frequent
