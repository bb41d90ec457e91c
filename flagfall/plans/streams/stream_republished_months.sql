SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS bronze_rows, count(*) FILTER (reasons = '') AS fact_rows,
       sum(if(reasons = '', try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)), 0))::DECIMAL(20, 2) AS revenue,
       fact_rows AS demand_trips
FROM judged_editions GROUP BY 1
