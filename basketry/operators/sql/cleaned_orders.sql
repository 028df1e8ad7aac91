-- From raw (typed nested orders): cleaned, with all further columns kept, and cleaned_lines.
defaulted AS (
    SELECT * REPLACE (
        coalesce(order_id, 0) AS order_id, coalesce(user_id, 0) AS user_id,
        coalesce(order_number, 0) AS order_number, coalesce(order_dow, 0) AS order_dow,
        coalesce(order_hour_of_day, 0) AS order_hour_of_day,
        coalesce(days_since_prior_order, 0) AS days_since_prior_order,
        coalesce(nullif(eval_set, ''), 'prior') AS eval_set,
        coalesce([{
            product_id: coalesce(p.product_id, 0), product_name: trim(p.product_name, $white_space),
            aisle_id: coalesce(p.aisle_id, 0), aisle: trim(coalesce(nullif(p.aisle, ''), 'unknown'), $white_space),
            department_id: coalesce(p.department_id, 0),
            department: trim(coalesce(nullif(p.department, ''), 'unknown'), $white_space),
            add_to_cart_order: coalesce(p.add_to_cart_order, 0), reordered: coalesce(p.reordered, 0),
            is_reordered: if(p.reordered = 1, 1, 0)
        } FOR p IN products IF trim(p.product_name, $white_space) <> ''], []) AS products
    )
    FROM raw
), cleaned AS (
    SELECT *, len(products) AS total_products,
           if(order_dow BETWEEN 0 AND 6, dayname(DATE '2000-01-01' + order_dow::INT), 'unknown') AS order_day_name,
           if(days_since_prior_order = 0, 1, 0) AS is_first_order,
           CASE WHEN order_hour_of_day NOT BETWEEN 5 AND 20 THEN 'night' WHEN order_hour_of_day <= 11 THEN 'morning'
                WHEN order_hour_of_day <= 16 THEN 'afternoon' ELSE 'evening' END AS order_time_category
    FROM defaulted
), cleaned_lines AS (
    SELECT * REPLACE (
        coalesce(nullif(aisle, ''), 'unknown') AS aisle, coalesce(nullif(department, ''), 'unknown') AS department
    )
    FROM (SELECT * EXCLUDE (products), unnest(products, recursive := true) FROM cleaned)
)
