SELECT d AS date_day, year(d) AS year, month(d) AS month, day(d) AS day, quarter(d) AS quarter, dayofweek(d) + 1 AS day_of_week,
    dayofyear(d) AS day_of_year, CAST(strftime(d, '%U') AS BIGINT) AS week_of_year, dayname(d) AS day_name, monthname(d) AS month_name,
    strftime(d, '%Y-%m') AS year_month, dayofweek(d) BETWEEN 1 AND 5 AS is_weekday, 'Q' || quarter(d) AS fiscal_quarter
FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS d FROM shop_orders)
