WITH intervals (longest, label) AS (VALUES (7, '1-7 hari'), (14, '8-14 hari'), (30, '15-30 hari')),
labelled AS (
    SELECT days_since_prior_order AS gap,
           (SELECT arg_min(label, longest) FROM intervals WHERE days_since_prior_order <= longest) AS label
    FROM basket_orders
)
SELECT if(gap = 0, 'First order', coalesce(label, '30+ hari')) AS interval_bucket, count(*) AS total_orders
FROM labelled GROUP BY ALL ORDER BY min(gap)
