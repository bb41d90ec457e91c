-- The calendar dimension of some bronze rows.
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_id, full_date, year(full_date)::INTEGER AS year,
       month(full_date)::INTEGER AS month, monthname(full_date) AS month_name, day(full_date)::INTEGER AS day,
       (dayofweek(full_date) + 1)::INTEGER AS day_of_week, dayname(full_date) AS day_name,
       weekofyear(full_date)::INTEGER AS week_of_year, quarter(full_date)::INTEGER AS quarter,
       isodow(full_date) >= 6 AS is_weekend
FROM (SELECT tpep_pickup_datetime::DATE AS full_date FROM $source UNION SELECT tpep_dropoff_datetime::DATE FROM $source)
WHERE full_date IS NOT NULL
