SELECT * FROM int_product_performance
