SELECT pickup_location_id, date_trunc('hour', pickup_timestamp) AS hour_start, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, max(pickup_timestamp) AS last_pickup
FROM facts GROUP BY ALL
