SELECT brand, CAST(count(*) AS BIGINT) AS product_count, sum(total_revenue) AS brand_revenue,
    list({'product_id': product_id, 'product_name': product_name, 'total_revenue': total_revenue}
         ORDER BY total_revenue DESC, product_id)[1:3] AS top_products
FROM dim_products WHERE abc_class <> 'No Sales' GROUP BY brand
