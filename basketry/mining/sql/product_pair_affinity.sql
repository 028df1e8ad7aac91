WITH $recurring_pairs
SELECT *, baskets_both / (FROM basket_count) AS support, baskets_both / baskets_a AS confidence_a_to_b,
       baskets_both / baskets_b AS confidence_b_to_a,
       baskets_both * (FROM basket_count) / (baskets_a * baskets_b) AS lift
FROM pairs
