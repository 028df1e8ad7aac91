WITH RECURSIVE $frequent_sets,
rules AS (
    SELECT [id FOR id IN ids IF id <> consequent_id] AS antecedent, consequent_id, baskets
    FROM (SELECT *, unnest(ids) AS consequent_id FROM frequent)
)
SELECT array_to_string(antecedent, ',') AS antecedent_ids, consequent_id, rules.baskets,
       rules.baskets / frequent.baskets AS confidence, confidence * (FROM basket_count) / singles.baskets AS lift
FROM rules JOIN frequent ON ids = antecedent JOIN singles ON product_id = consequent_id
WHERE confidence >= 0.25
