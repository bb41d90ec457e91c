-- Valid bronze rows as facts without ids, then a few conveniences. Amounts go through their shortest decimal text.
SELECT VendorID AS vendor_id,
       strftime(tpep_pickup_datetime, '%Y%m%d')::INTEGER AS pickup_date_id,
       strftime(tpep_dropoff_datetime, '%Y%m%d')::INTEGER AS dropoff_date_id,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type AS payment_type_id,
       try_cast(trunc(RatecodeID) AS INTEGER) AS rate_code_id, store_and_fwd_flag,
       tpep_pickup_datetime AS pickup_timestamp, tpep_dropoff_datetime AS dropoff_timestamp,
       ((dropoff_second - pickup_second) / 60::DOUBLE)::FLOAT AS trip_duration_minutes,
       try_cast(trunc(passenger_count) AS INTEGER) AS passenger_count,
       coalesce(try_cast(trip_distance AS FLOAT), 'Infinity'::FLOAT) AS trip_distance,
       try_cast(COLUMNS('amount|extra|tax|surcharge|fee')::VARCHAR AS DECIMAL(10, 2)),
       ingestion_month,
       pickup_second, dropoff_second, tpep_pickup_datetime::DATE AS pickup_date,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, hour(tpep_pickup_datetime)::INTEGER AS pickup_hour,
       isodow(tpep_pickup_datetime) >= 6 AS is_weekend
FROM (
    SELECT *, epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT AS pickup_second,
           epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT AS dropoff_second
    FROM $source WHERE reasons = ''
)
