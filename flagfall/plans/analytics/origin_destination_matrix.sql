WITH matrix AS (
    SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
           avg(trip_distance::DOUBLE) AS avg_distance, avg(trip_duration_minutes::DOUBLE) AS avg_minutes
    FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL
)
SELECT there.*, coalesce(back.trips, 0) AS return_trips
FROM matrix there LEFT JOIN matrix back
  ON back.pickup_location_id = there.dropoff_location_id AND back.dropoff_location_id = there.pickup_location_id
