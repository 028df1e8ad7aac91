SELECT if(flag = 1, 'First Order', 'Repeat Order') AS order_type, total
FROM (SELECT is_first_order AS flag, count(*) AS total FROM basket_orders GROUP BY ALL)
