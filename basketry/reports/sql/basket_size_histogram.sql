SELECT total_products AS jumlah_produk, count(*) AS jumlah_order FROM basket_orders GROUP BY ALL ORDER BY 1
