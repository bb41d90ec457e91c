-- Bronze rows with the list of their faults, which is empty for a fact.
SELECT *, concat_ws(',',
    CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_pickup' END,
    CASE WHEN tpep_dropoff_datetime IS NULL THEN 'null_dropoff' END,
    CASE WHEN (coalesce(try_cast(trip_distance AS FLOAT), trip_distance) > 0) IS NOT TRUE THEN 'bad_distance' END,
    CASE WHEN (try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) > 0) IS NOT TRUE THEN 'bad_total' END,
    CASE WHEN date_trunc('second', tpep_dropoff_datetime) <= date_trunc('second', tpep_pickup_datetime)
         THEN 'bad_order' END) AS reasons
FROM $source
