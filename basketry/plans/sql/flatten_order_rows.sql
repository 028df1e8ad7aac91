WITH raw AS (SELECT * FROM raw_orders),
$cleaned_orders
SELECT * EXCLUDE (fetched_at, products) REPLACE (days_since_prior_order::FLOAT AS days_since_prior_order),
       fetched_at AS ingested_at
FROM cleaned
