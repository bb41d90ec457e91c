WITH ranked AS (
    SELECT *, count(*) OVER peers AS size, row_number() OVER (peers ORDER BY fare_amount) AS place
    FROM facts WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND fare_amount IS NOT NULL
    WINDOW peers AS (PARTITION BY pickup_location_id, dropoff_location_id, rate_code_id)
)
SELECT pickup_location_id, dropoff_location_id, rate_code_id, vendor_id, pickup_timestamp, fare_amount,
       max(if(place = ceil(size / 4), fare_amount, NULL)) OVER peers AS q1_fare,
       max(if(place = ceil(3 * size / 4), fare_amount, NULL)) OVER peers AS q3_fare
FROM ranked WHERE size >= 5
WINDOW peers AS (PARTITION BY pickup_location_id, dropoff_location_id, rate_code_id)
QUALIFY fare_amount - q3_fare > 3 * (q3_fare - q1_fare)
