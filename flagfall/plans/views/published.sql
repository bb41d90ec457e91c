-- The rows of all well-named files, conformed to the trip columns.
WITH trimmed AS (
    SELECT file_name, store_and_fwd_flag, trim(COLUMNS(* EXCLUDE (file_name, store_and_fwd_flag)), ' ')
    FROM raw_trips_text
), parsed AS (
    SELECT file_name, store_and_fwd_flag,
           try_cast(regexp_extract(COLUMNS('^(vendorid|..locationid|payment_type)$'), '^[+-]?[0-9]+$') AS INTEGER),
           try_cast(regexp_extract(COLUMNS('_datetime$'), '^[0-9]{4}-[0-9]+-[0-9]+[ T][0-9]+:[0-9:.]+$') AS TIMESTAMP),
           try_cast(regexp_extract(COLUMNS('count|distance|ratecodeid|amount|extra|surcharge|fee'),
                                   '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM trimmed
), layouts AS (
    SELECT 'raw_trips' AS source_table, * FROM raw_trips
    UNION ALL BY NAME SELECT 'raw_trips_legacy' AS source_table, * FROM raw_trips_legacy
    UNION ALL BY NAME SELECT 'raw_trips_text' AS source_table, * FROM parsed
)
SELECT try_cast(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count::DOUBLE AS passenger_count, trip_distance, RatecodeID::DOUBLE AS RatecodeID, store_and_fwd_flag,
       try_cast(PULocationID AS INTEGER) AS PULocationID, try_cast(DOLocationID AS INTEGER) AS DOLocationID,
       try_cast(payment_type AS INTEGER) AS payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee,
       source_table, file_name, substr(file_name, 17, 7) AS file_month
FROM layouts
WHERE regexp_full_match(file_name, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
