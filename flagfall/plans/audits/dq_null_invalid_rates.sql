WITH verdicts AS (
    -- Per value: null if it is null, else whether it is valid.
    SELECT ingestion_month,
           VendorID IN (1, 2, 6, 7) AS VendorID,
           if(tpep_pickup_datetime IS NULL, NULL,
              coalesce(strftime(tpep_pickup_datetime, '%Y-%m') = ingestion_month, true)) AS tpep_pickup_datetime,
           if(tpep_dropoff_datetime IS NULL, NULL,
              coalesce(date_trunc('second', tpep_dropoff_datetime) > date_trunc('second', b.tpep_pickup_datetime),
              true))
               AS tpep_dropoff_datetime,
           RatecodeID IN (1, 2, 3, 4, 5, 6, 99) AS RatecodeID,
           store_and_fwd_flag IN ('Y', 'N') AS store_and_fwd_flag,
           if(PULocationID IS NULL, NULL, PULocationID IN (SELECT LocationID FROM zone_lookup)) AS PULocationID,
           if(DOLocationID IS NULL, NULL, DOLocationID IN (SELECT LocationID FROM zone_lookup)) AS DOLocationID,
           payment_type BETWEEN 0 AND 6 AS payment_type,
           isfinite(COLUMNS('trip_distance|total_amount')) AND COLUMNS('trip_distance|total_amount') > 0,
           isfinite(COLUMNS('count$|fare|extra|tax|tip|tolls|surcharge|fee'))
               AND COLUMNS('count$|fare|extra|tax|tip|tolls|surcharge|fee') >= 0
    FROM bronze_trips b
)
SELECT ingestion_month, column_name, count(*) AS row_count, count(*) FILTER (valid IS NULL) AS null_rows,
       count(*) FILTER (NOT valid) AS invalid_rows, null_rows / row_count AS null_rate,
       invalid_rows / row_count AS invalid_rate
FROM verdicts UNPIVOT INCLUDE NULLS (valid FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_month))))
GROUP BY ingestion_month, column_name
