WITH entries AS (
    SELECT ingestion_month, reasons, try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total,
           (ingestion_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID) AS trip
    FROM judged WHERE reasons = '' OR total < 0
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trip, total) AS turn FROM entries
), paired AS (
    SELECT *, count(*) OVER (PARTITION BY trip, abs(total), turn) = 2 AS cancels FROM numbered
)
SELECT ingestion_month, count(*) FILTER (total < 0) AS reversals, count(*) FILTER (total < 0 AND cancels) AS matched,
       sum(if(total > 0, total, 0))::DECIMAL(20, 2) AS gross_revenue,
       sum(if(total > 0 AND cancels, total, 0))::DECIMAL(20, 2) AS reversed_revenue,
       sum(if(total > 0 AND NOT cancels, total, 0))::DECIMAL(20, 2) AS net_revenue
FROM paired GROUP BY ALL
