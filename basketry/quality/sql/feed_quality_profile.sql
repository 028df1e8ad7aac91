WITH lines AS (
    SELECT unnest(line) FROM (SELECT unnest(products) AS line FROM raw_orders) WHERE line IS NOT NULL
), cells AS (
    SELECT * FROM (SELECT COLUMNS(* EXCLUDE (delivery_id, fetched_at))::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
    UNION ALL
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM lines) UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(*)))
), fields AS (
    SELECT column_name AS field_name, column_type AS kind,
           CASE column_name WHEN 'order_dow' THEN 6 WHEN 'order_hour_of_day' THEN 23 WHEN 'reordered' THEN 1
                ELSE 4294967295 END AS highest
    FROM (DESCRIBE SELECT * EXCLUDE (delivery_id, fetched_at), unnest(products[1]) FROM raw_orders)
)
SELECT field_name, count(cells.field_name) AS checked, count(cells.field_name) - count(cell) AS null_values,
       count(*) FILTER (if(kind = 'VARCHAR', trim(cell, $white_space) = '', cell = '[]')) AS empty_values,
       count(*) FILTER (kind = 'VARCHAR' AND trim(cell, $white_space) NOT IN ('', cell)) AS padded_values,
       count(*) FILTER (
           kind <> 'VARCHAR' AND (TRY_CAST(cell AS DOUBLE) < 0
               OR (kind <> 'DOUBLE' AND TRY_CAST(cell AS DOUBLE) > highest))
       ) AS odd_values
FROM fields LEFT JOIN cells USING (field_name) GROUP BY ALL
