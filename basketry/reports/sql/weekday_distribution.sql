SELECT if(order_dow BETWEEN 0 AND 6, ['Minggu', 'Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu'][order_dow + 1],
       NULL) AS hari,
       order_dow, count(*) AS jumlah_order
FROM basket_orders GROUP BY ALL ORDER BY 2
