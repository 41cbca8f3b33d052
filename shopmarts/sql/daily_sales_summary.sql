SELECT * FROM daily_sales_summary
