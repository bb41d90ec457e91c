WITH places AS (
    SELECT * FROM zone_lookup
    QUALIFY row_number() OVER (PARTITION BY LocationID ORDER BY Borough NULLS LAST, Zone NULLS LAST) = 1
)
SELECT pickup_timestamp, dropoff_timestamp, vendor.label AS vendor_name, payment.label AS payment_type_desc,
       rate.label AS rate_code_desc, origin.Borough AS pickup_borough, origin.Zone AS pickup_zone,
       destination.Borough AS dropoff_borough, destination.Zone AS dropoff_zone,
       dayname(pickup_timestamp) AS pickup_day_name, is_weekend AS pickup_is_weekend,
       dayname(dropoff_timestamp) AS dropoff_day_name, passenger_count, trip_distance, total_amount
FROM facts
LEFT JOIN code_labels vendor ON vendor.code_set = 'vendor' AND vendor.code = vendor_id
LEFT JOIN code_labels payment ON payment.code_set = 'payment_type' AND payment.code = payment_type_id
LEFT JOIN code_labels rate ON rate.code_set = 'rate_code' AND rate.code = rate_code_id
LEFT JOIN places origin ON origin.LocationID = pickup_location_id
LEFT JOIN places destination ON destination.LocationID = dropoff_location_id
