SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips
FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY count(*) >= 0.0015::DOUBLE * sum(count(*)) OVER ()
