SELECT customer_segment,
    quantile_disc(lifetime_revenue, 0.25) AS revenue_25th_percentile,
    quantile_disc(lifetime_revenue, 0.5) AS revenue_median,
    quantile_disc(lifetime_revenue, 0.75) AS revenue_75th_percentile
FROM dim_customers WHERE customer_segment <> 'No Orders' GROUP BY customer_segment
