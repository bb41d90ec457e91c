SELECT borough, pickup_hour, count(*) AS trips, count(*) FILTER (tip_amount > 0) AS tipped_trips,
       sum(tip_amount)::DOUBLE / sum(fare_amount)::DOUBLE AS tip_rate,
       median(tip_amount::DOUBLE / fare_amount::DOUBLE) AS median_tip_rate
FROM facts LEFT JOIN boroughs ON location_id = pickup_location_id
WHERE payment_type_id = 1 AND fare_amount > 0 AND tip_amount >= 0
GROUP BY ALL
