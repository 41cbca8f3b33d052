SELECT CAST(list_max(list_filter(list_transform(range(0, 40), lambda i: [100, 200, 500][i % 3 + 1] * 10.0 ** (i // 3)),
        lambda b: b <= round(lifetime_revenue, 2))) AS BIGINT) AS band_from,
    customer_segment, count(*) AS customer_count, sum(lifetime_revenue) AS total_revenue
FROM dim_customers GROUP BY 1, 2
